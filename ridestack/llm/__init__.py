"""Text operators for building language-model training data.

Each module holds one operator with an interface of its own; ``queries``
applies them to a folder's tables. Documents are rows with ``doc_id`` and
``text``; operators read those two columns by name and ignore any others.
"""
