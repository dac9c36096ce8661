"""Token ids of documents as Parquet files that can be read in parts.

Each file holds a range of ``doc_id`` in ascending order: the ids of a
document as a list column with dictionary encoding, and narrow columns with
delta encoding. Row groups are small and pages carry an index, so a reader
that asks for some documents, or only for their lengths, skips the rest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsense.llm.texts import byte_codes, flat_texts, release_memory, run_hashes, short_batches

END = 0
CACHED_WORDS = 1 << 20
SLICE_BYTES = 1 << 20
ROW_GROUP_MB = 32
_SPACE = r"[\x09-\x0D\x{85}\p{Z}]"
_MANY_SPACES = f"{_SPACE}{{3}}|{_SPACE}{{2}}$"


class WordEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer, each distinct word only once.

    Such a tokenizer begins a new piece at a space before a word, and at ASCII
    punctuation after a letter or digit, so a text may be cut there. Texts with
    longer white space are encoded in one piece. Known words are held by their
    64-bit hashes; when there are too many, those met least are dropped.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[i for token, i in vocabulary.items() if token[0] == "Ġ"]] = True  # stands for a space
        self.special = [str(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()]
        # Known pieces by ascending hash: where their ids begin, how many they are, and how often slices had them.
        self.names = np.zeros(0, np.uint64)
        self.starts, self.sizes, self.uses = (np.zeros(0, np.int32) for _ in range(3))
        self.ids = np.zeros(0, np.int32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.array([len(x) for x in found], np.int64)
        return np.fromiter(chain.from_iterable(found), np.int32, sizes.sum()), sizes

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words with a space before each: many as one text, where each begins at the id with its space."""
        ids, _ = self._encode([" " + " ".join(words[i : i + 100]) for i in range(0, len(words), 100)])
        return ids, np.diff(np.append(np.flatnonzero(self.begins[ids]), len(ids)))

    def _drop_rare(self) -> None:
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: CACHED_WORDS // 2])
        self.names, sizes, starts = self.names[kept], self.sizes[kept], self.starts[kept]
        ends = np.cumsum(sizes)
        self.ids = self.ids[np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)]
        self.starts, self.sizes, self.uses = (ends - sizes).astype(np.int32), sizes, np.zeros(len(kept), np.int32)

    def _learn(self, names: np.ndarray, pieces: list[str], spaced: np.ndarray) -> None:
        """Keep the ids of new pieces; those ``spaced`` stand after a space.

        Words that begin or end with white space would run into their
        neighbours, so they are encoded alone.
        """
        plain = spaced & np.fromiter((x != "" and x[0].isprintable() and x[-1].isprintable() for x in pieces), bool, len(pieces))
        order = np.argsort(~plain, kind="stable")
        n = int(plain.sum())
        ids, sizes = self._encode_words([pieces[i] for i in order[:n]])
        more, others = self._encode([" " * int(spaced[i]) + pieces[i] for i in order[n:]])
        sizes = np.concatenate([sizes, others])
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, ids, more])
        names = names[order]
        order = np.argsort(names)
        at = np.searchsorted(self.names, names[order])
        self.names = np.insert(self.names, at, names[order])
        self.starts = np.insert(self.starts, at, starts[order])
        self.sizes = np.insert(self.sizes, at, sizes[order])
        self.uses = np.insert(self.uses, at, 0)

    def _places(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray, n_spaced: int) -> np.ndarray:
        """Where each piece of ``data`` stands among the known ones; the first ``n_spaced`` have a space before them."""
        names = run_hashes(byte_codes()[data], begin, end)
        names[n_spaced:] ^= np.uint64(1)
        names, first, which = np.unique(names, return_index=True, return_inverse=True)
        if len(self.names) + len(names) > CACHED_WORDS:
            self._drop_rare()
        at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        new = np.flatnonzero(self.names[at] != names) if len(self.names) else np.arange(len(names))
        if len(new):
            held = data.tobytes()
            pieces = [held[a:b].decode() for a, b in zip(begin[first[new]].tolist(), end[first[new]].tolist(), strict=True)]
            self._learn(names[new], pieces, first[new] < n_spaced)
            at = np.searchsorted(self.names, names)
        self.uses[at] += 1
        return at[which]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row with ``END`` after each, and where each text ends. Null: empty."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, _MANY_SPACES)
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        at = split.offsets.to_numpy() - split.offsets[0].as_py()
        words = split.flatten().dictionary_encode()
        stems = pc.utf8_rtrim(words.dictionary, characters=punctuation)
        data, starts = flat_texts(words.dictionary)
        begin, end = starts[:-1], starts[1:]
        cut = pc.match_substring_regex(stems, r"[\pL\pN]$")
        for token in self.special:  # not to be cut
            cut = pc.and_not(cut, pc.match_substring(words.dictionary, token))
        cut = np.where(cut.to_numpy(zero_copy_only=False), begin + pc.binary_length(stems).to_numpy(), end)
        ending = np.flatnonzero(cut < end)
        known = self._places(data, np.append(begin, cut[ending]), np.append(cut, end[ending]), len(begin))

        # The first word has no space before it; it, or the whole text, is encoded for each text.
        ids, sizes = self._encode(pc.if_else(whole, texts, pc.list_element(split, 0)).to_pylist())
        held = np.concatenate([self.ids, ids, np.array([END], np.int32)])
        starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes, [len(held) - 1, 0]])
        sizes = np.concatenate([self.sizes, sizes, [1, 0]])
        nothing, end_mark = len(sizes) - 1, len(sizes) - 2
        pieces = np.full((len(begin), 2), nothing)
        pieces[:, 0] = known[: len(begin)]
        pieces[ending, 1] = known[len(begin) :]
        pieces = pieces[words.indices.to_numpy()]
        pieces[at[:-1], 0] = len(self.names) + np.arange(len(texts))
        pieces[at[:-1], 1] = nothing
        pieces = np.insert(pieces.ravel(), 2 * at[1:], end_mark)
        length = sizes[pieces]
        last = np.cumsum(length)
        return held[np.arange(last[-1]) + np.repeat(starts[pieces] - last + length, length)], last[2 * at[1:] + np.arange(len(texts))]


def write(docs: DataFrame, folder: str, tokenizer_file: str) -> None:
    """Write the ids of all documents, with id 0 after each, as a new table in ``folder``.

    ``docs`` needs doc_id and text; other columns are ignored. Null texts are
    empty, repeated rows are written as often. Columns: ``doc_id``, ``shard``
    (number of the file's range), ``first`` (ids before it in the shard),
    ``n_tokens`` and ``tokens``. The driver reads the tokenizer's file.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    kind = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, shard, before = _encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            bytes_before = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy())
            cuts = np.flatnonzero(np.diff(bytes_before // SLICE_BYTES)) + 1
            for i, j in pairwise([0, *cuts.tolist(), batch.num_rows]):
                if i == j:
                    continue
                some = batch.slice(i, j - i)
                ids, last = encoder.encode(some.column(1))
                ends = np.append(0, last)
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0),
                        pa.array(np.full(len(some), shard, np.int32)),
                        pa.array(before + ends[:-1]),
                        pa.array(np.diff(ends)),
                        lists,
                    ],
                    names=["doc_id", "shard", "first", "n_tokens", "tokens"],
                )
                before += int(ends[-1])
        release_memory()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    ordered = ordered.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    encoded = ordered.mapInArrow(
        run, f"doc_id {kind}, shard int, first bigint, n_tokens bigint, tokens array<int>"
    )
    writer = encoded.write.mode("errorifexists").option("parquet.writer.version", "v2")
    writer = writer.option("parquet.block.size", ROW_GROUP_MB << 20).option("parquet.enable.dictionary", "false")
    writer = writer.option("parquet.enable.dictionary#tokens.list.element", "true")
    with short_batches(spark):
        writer.parquet(folder)


_encoders: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """This worker's encoder, whose words serve later tasks too."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The table in ``folder`` with ``start``, the number of ids of all documents before each.

    Starts come from the narrow columns alone; select what is needed and the
    ids of other columns or documents aren't read.
    """
    table = spark.read.parquet(folder)
    shards = table.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("base"))
    # One row per written range, so as few as there were partitions.
    return table.join(F.broadcast(shards), "shard").withColumn("start", F.col("base") + F.col("first")).drop("base")


def checksums(table: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, that of the ids as unsigned 32-bit integers."""
    from zlib import crc32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            flat, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            sums = [crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    kind = dict(table.dtypes)["doc_id"]
    return table.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        run, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
