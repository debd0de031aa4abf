"""Judge documents by their perplexity under a language model of trusted text.

The model is an interpolated Kneser-Ney model with modified discounts over
character sequences of length ``ORDER``. Counts, contexts and back-off weights
are Spark tables joined by sequence. To score, every document's sequence
counts are packed by model shard and meet the shard's probabilities in one
task, which passes on one sum for each document; neither texts nor the model
are gathered anywhere.

Ordinary words said over and over look like trusted text to any such model.
So a second, small model learns how far back the words of trusted text last
occurred, and a document whose words return unlike that is rejected too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestack.llm.frames import broadcast_if_small, map_texts, release_memory, unused_name
from ridestack.llm.texts import TextSlice, find_words, lower_ascii, mix, word_hashes

ORDER = 4
#: Bits of a letter; characters from U+0FFF on share letters by hash. Letter 0 stands before the text.
LETTER_BITS = 12
LETTERS = 1 << LETTER_BITS
#: Sequences in a shard of the model, and characters scored by one task, about.
SHARD_GRAMS, TASK_CHARS = 1_000_000, 32_000_000
#: A document may be as unlike trusted text of its language as all but this share of it, and then some bits more.
TAIL, SLACK_BITS = 0.005, 0.25
#: Weight, in characters, of the language's usual value in a text's mean; it steadies short texts.
PRIOR_CHARS = 200
#: Groups of distances to a word's last occurrence in its text: none, 1 word, 2-3, 4-7 and so on.
DISTANCES = 12
#: Weight, in words, of all trusted text in a language's distances, and of the usual value in a text's mean.
PRIOR_RETURNS, PRIOR_WORDS = 1000, 10
#: Bits a word by which distances may be more surprising than in nearly all trusted texts.
RETURN_SLACK = 0.5


def letter_grams(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The sequence that ends at each character, as one number, and the first one of each row."""
    points = np.frombuffer(part.data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    letters = points.astype(np.uint64)
    far = letters >= LETTERS - 1
    letters[far] = mix(letters[far]) % np.uint64(LETTERS - 1)
    letters += np.uint64(1)
    starts = np.append(0, np.cumsum((part.data & 0xC0) != 0x80))[part.offsets]
    grams = letters.copy()
    place = np.arange(len(letters)) - np.repeat(starts[:-1], np.diff(starts))
    for back in range(1, ORDER):
        before = np.where(place[back:] >= back, letters[:-back], np.uint64(0))
        grams[back:] |= before << np.uint64(back * LETTER_BITS)
    return grams, starts


def count_grams(docs: DataFrame) -> DataFrame:
    """``gram`` and how often it occurs in all texts, ``n``."""

    def count(ids: pa.Array, part: TextSlice) -> dict[str, object]:
        grams, counts = np.unique(letter_grams(part)[0], return_counts=True)
        return {"gram": grams.view(np.int64), "n": counts}

    return map_texts(docs, count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _suffix(length: int) -> Column:
    """The last ``length`` letters of ``gram``."""
    return F.col("gram").bitwiseAND(F.lit((1 << length * LETTER_BITS) - 1))


def log_probabilities(trusted: DataFrame, grams: DataFrame) -> DataFrame:
    """``gram`` and ``bits``, minus the binary logarithm of its last letter's probability after the others.

    ``trusted`` has the counts to learn from. Below the longest sequences the
    counts are of distinct letters before a sequence, as Kneser and Ney have it.
    """
    levels, counts = [], trusted
    for length in range(ORDER, 0, -1):
        levels.append((length, counts.checkpoint()))
        counts = levels[-1][1].select(_suffix(length - 1).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    scored = grams.select("gram").withColumn("p", F.lit(1.0 / LETTERS))
    for length, counts in reversed(levels):
        few = counts.agg(*[F.count_if(F.col("n") == i) for i in range(1, 5)]).first()
        share = few[0] / (few[0] + 2 * few[1]) if few[0] else 0.5
        discount = [i - (i + 1) * share * few[i] / few[i - 1] if few[i - 1] else i * 0.5 for i in range(1, 4)]
        discount = [min(max(d, 0.05), i - 0.05) for i, d in enumerate(discount, 1)]
        off = F.when(F.col("n") == 1, discount[0]).when(F.col("n") == 2, discount[1]).otherwise(discount[2])
        counts = counts.withColumn("off", off).withColumn("context", F.shiftright("gram", LETTER_BITS))
        contexts = counts.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("left"))
        seen = counts.select(F.col("gram").alias("own"), (F.col("n") - F.col("off")).alias("rest"))
        scored = (
            scored.withColumn("own", _suffix(length))
            .withColumn("context", F.shiftright("own", LETTER_BITS))
            .join(seen, "own", "left")
            .join(contexts, "context", "left")
            .withColumn("p", F.expr("coalesce(rest / total, 0) + coalesce(left, 1) * p"))
            .select("gram", "p")
        )
    return scored.select("gram", (-F.log2("p")).alias("bits"))


def text_perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``row_key`` (a hash of id and text), ``chars`` and ``bits`` of every text that has characters.

    ``bits`` is the sum over all characters under the model of ``trusted``.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    grams = count_grams(keyed).checkpoint()
    size, total = grams.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    shards = max(1, -(-size // SHARD_GRAMS))
    copies = max(2, -(-total // (TASK_CHARS * shards)))
    schema = "task int, gram long, bits double, packed binary"

    def pack(ids: pa.Array, part: TextSlice) -> dict[str, object]:
        found, starts = letter_grams(part)
        row = np.repeat(np.arange(part.rows, dtype=np.uint64), np.diff(starts))
        pairs, counts = np.unique((row << np.uint64(48)) | found, return_counts=True)
        rows, own = pairs >> np.uint64(48), pairs & np.uint64((1 << 48) - 1)
        shard = mix(own) % np.uint64(shards)
        keys = ids.to_numpy()
        copy = int(mix(keys[:1].view(np.uint64))[0] % np.uint64(copies))
        tasks, packs = [], []
        for number in range(shards):
            chosen = shard == number
            if chosen.any():
                kinds, index = np.unique(own[chosen], return_inverse=True)
                held, first = np.unique(rows[chosen], return_index=True)
                arrays = [keys[held.astype(np.int64)], first, kinds, index.astype("<u4"), counts[chosen].astype("<u4")]
                tasks.append(number * copies + copy)
                packs.append(_packed(arrays))
        none = [None] * len(tasks)
        return {
            "task": pa.array(tasks, pa.int32()),
            "gram": pa.array(none, pa.int64()),
            "bits": pa.array(none, pa.float64()),
            "packed": pa.array(packs, pa.binary()),
        }

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, known, bits = None, [], []
        for batch in batches:
            tasks = batch.column("task").to_numpy()
            for a, b in zip(*_runs(tasks)):
                if tasks[a] != task:
                    task, known, bits = tasks[a], [], []
                part = batch.slice(a, b - a)
                model = part.filter(part.column("gram").is_valid())
                if model.num_rows:
                    known.append(model.column("gram").to_numpy())
                    bits.append(model.column("bits").to_numpy())
                for packed in part.column("packed").drop_null():
                    if len(known) > 1:  # the model's rows come first, in order
                        known, bits = [np.concatenate(known)], [np.concatenate(bits)]
                    keys, first, kinds, index, counts = _unpacked(packed.as_py())
                    each = bits[0][np.searchsorted(known[0], kinds.view(np.int64))][index] * counts
                    sums = [pa.array(keys), pa.array(np.add.reduceat(each, first)), pa.array(np.add.reduceat(counts, first, dtype=np.int64))]
                    yield pa.RecordBatch.from_arrays(sums, names=["row_key", "bits", "chars"])
        task = known = bits = None
        release_memory()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = (mix(batch.column("gram").to_numpy().view(np.uint64)) % np.uint64(shards)).astype(np.int32)
            for copy in range(copies):
                columns = [pa.array(shard * np.int32(copies) + np.int32(copy)), *batch.columns, pa.nulls(len(shard), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["task", "gram", "bits", "packed"])

    model = log_probabilities(count_grams(trusted), grams).mapInArrow(place, schema)
    both = model.unionByName(map_texts(keyed, pack, schema)).repartitionById(shards * copies, F.col("task"))
    sums = both.sortWithinPartitions("task", F.col("gram").asc_nulls_last()).mapInArrow(
        score, "row_key long, bits double, chars long"
    )
    return sums.groupBy("row_key").agg(F.sum("bits").alias("bits"), F.sum("chars").alias("chars"))


def word_returns(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``row_key`` (from ``doc_id``) and ``returns``, the number of words in each group of distances."""

    def count(ids: pa.Array, part: TextSlice) -> dict[str, object]:
        data = lower_ascii(part.data)
        words = find_words(data, part.offsets)
        row = np.repeat(np.arange(part.rows), np.diff(words.first))
        keys = mix(word_hashes(data, words) + row.astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        again = keys[order[1:]] == keys[order[:-1]]
        steps = np.zeros(len(order), dtype=np.int64)
        steps[order[1:][again]] = np.diff(order)[again]
        group = np.minimum(np.frexp(steps)[1], DISTANCES - 1)
        counts = np.bincount(row * DISTANCES + group, minlength=part.rows * DISTANCES)
        bounds = np.arange(0, len(counts) + 1, DISTANCES, dtype=np.int32)
        return {"row_key": ids, "returns": pa.ListArray.from_arrays(bounds, counts)}

    return map_texts(docs, count, "row_key long, returns array<long>", carry=carry)


def _runs(values: np.ndarray) -> tuple[list[int], list[int]]:
    """Bounds of runs of equal values."""
    cuts = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return ([0, *cuts], [*cuts, len(values)]) if len(values) else ([], [])


def _packed(arrays: list[np.ndarray]) -> bytes:
    """Arrays of 64-bit keys, starts and sequences, then 32-bit places and counts, compressed.

    Places are stored as steps. The 32-bit numbers are mostly small, so their
    bytes are stored lowest first for all numbers, then the next, and so on.
    """
    *wide, index, counts = arrays
    steps = np.diff(index, prepend=np.uint32(0))
    planes = [a.view(np.uint8).reshape(-1, 4).T for a in (steps, counts)]
    sizes = np.array([len(a) for a in arrays], dtype=np.int64)
    raw = b"".join(a.tobytes() for a in [sizes, *wide, *planes])
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpacked(data: bytes) -> list[np.ndarray]:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    sizes, at, arrays = np.frombuffer(raw, np.int64, 5), 40, []
    for size, kind in zip(sizes, (np.int64, np.int64, np.uint64)):
        arrays.append(np.frombuffer(raw, kind, size, at))
        at += 8 * size
    for size in sizes[3:]:
        planes = np.frombuffer(raw, np.uint8, 4 * size, at).reshape(4, size)
        arrays.append(np.ascontiguousarray(planes.T).view("<u4").ravel())
        at += 4 * size
    arrays[3] = np.cumsum(arrays[3], dtype=np.uint32)
    return arrays


def classify_quality(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``bits_per_char``, ``perplexity`` and ``kept`` of every document.

    ``trusted_ids`` has the ``doc_id`` of documents known to be good; the models
    and each language's limits come from all of them. A document is kept if
    its bits a character lie between the language's limits and its words
    return at usual distances. A language without trusted documents takes the
    limits of all. NULL and empty texts have neither bits nor perplexity and
    are not kept. Repeated rows are judged alike.
    """
    ids = trusted_ids.select("doc_id").where("doc_id is not null").distinct()
    trusted = docs.join(broadcast_if_small(ids), "doc_id", "left_semi")
    sums = text_perplexities(docs, trusted).checkpoint()
    row_key, lang = F.xxhash64("doc_id", "text"), F.coalesce("lang", F.lit("")).alias("lang")
    rows = word_returns(docs.select(row_key.alias("doc_id"), "text", F.col("doc_id").alias("id"), lang), ("id", "lang"))
    rows = rows.withColumnRenamed("id", "doc_id")
    judged = rows.join(sums, "row_key", "left").join(ids.withColumn("trusted", F.lit(True)), "doc_id", "left")
    judged = judged.withColumn("own", F.col("bits") / F.col("chars")).checkpoint()

    good = judged.where("trusted and own is not null")
    median = F.percentile_approx("own", 0.5).alias("usual")
    returns = [F.col("returns")[i] for i in range(DISTANCES)]
    known = F.array(*map(F.sum, returns)).alias("known")
    overall, counts = good.agg(median, known).first()
    shares = np.array([(n or 0) + 1 for n in counts], dtype=float)
    shares /= shares.sum()
    smooth = [F.col("known")[i] + PRIOR_RETURNS * float(share) for i, share in enumerate(shares)]
    costs = F.array(*[F.log2(sum(smooth[1:], smooth[0]) / n) for n in smooth]).alias("costs")
    usual = broadcast_if_small(good.groupBy("lang").agg(median, known).select("lang", "usual", costs).checkpoint())
    steady = (F.col("bits") + PRIOR_CHARS * F.coalesce("usual", F.lit(overall).cast("double"))) / (F.col("chars") + PRIOR_CHARS)
    cost = F.coalesce("costs", F.array(*[F.lit(float(c)) for c in -np.log2(shares)]))
    spent = [n * cost[i] for i, n in enumerate(returns)]
    expected = PRIOR_WORDS * float(-(shares * np.log2(shares)).sum())
    surprise = sum(spent, F.lit(expected)) / sum(returns, F.lit(PRIOR_WORDS))
    judged = judged.join(usual, "lang", "left").withColumns({"steady": steady, "surprise": surprise})
    judged = judged.drop("returns", "costs").checkpoint()
    good = judged.where("trusted and own is not null")
    tails = F.percentile_approx("steady", [TAIL, 1 - TAIL], 10_000).alias("tails")
    farthest = F.percentile_approx("surprise", 1 - TAIL, 10_000).alias("farthest")
    limits = broadcast_if_small(good.groupBy("lang").agg(tails, farthest).checkpoint())
    both, most = good.agg(tails, farthest).first()
    low, high = both or (None, None)
    judged = judged.join(limits, "lang", "left").withColumns(
        {
            "low": F.coalesce(F.col("tails")[0], F.lit(low).cast("double")) - SLACK_BITS,
            "high": F.coalesce(F.col("tails")[1], F.lit(high).cast("double")) + SLACK_BITS,
            "most": F.coalesce("farthest", F.lit(most).cast("double")) + RETURN_SLACK,
        }
    )
    usual_text = F.col("steady").between(F.col("low"), F.col("high")) & (F.col("surprise") <= F.col("most"))
    kept = F.coalesce(usual_text, F.lit(False))
    return judged.select(
        "doc_id", "lang", F.col("own").alias("bits_per_char"), F.pow(F.lit(2.0), "own").alias("perplexity"), kept.alias("kept")
    )


def drop_low_quality(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The rows that the classifier keeps, all columns unchanged.

    Each row is judged by its own text, whether its ``doc_id`` is missing or
    repeated. Rows equal in id, text and language share a key and a verdict.
    """
    key = unused_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text", F.isnull("text"), "lang"))
    ids = trusted_ids.select("doc_id").where("doc_id is not null").distinct()
    trusted = keyed.join(broadcast_if_small(ids), "doc_id", "left_semi").select(F.col(key).alias("doc_id")).checkpoint()
    verdicts = classify_quality(keyed.select(F.col(key).alias("doc_id"), "text", "lang"), trusted)
    rejected = verdicts.where("not kept").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(broadcast_if_small(rejected), key, "left_anti").select(*docs.columns)
