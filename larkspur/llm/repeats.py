"""Removes long passages that stand in more than one place of a corpus.

A byte is removed if a string of 200 bytes that covers it also starts anywhere
else, in the same text or another.  All texts are judged as given.

Every window of 200 bytes is led by the 64-byte string in it with the least
hash, so equal windows have equal leads.  Neighbouring windows with one lead
form a segment.  Leads that occur once, which are most, end the search for
their windows at once; segments that equal all others of their lead are
repeats as a whole.  The rest, mostly the edges of repeated passages, is
indexed: their suffixes are sorted into a Burrows-Wheeler transform, kept as
runs with the text positions at run ends.  Only there are match lengths taken
from the text; between them the matching statistics follow by streaming along
it, as each position matches one byte less than the one before.

A lead shared by thousands of different segments (the edge of a passage that
very many texts hold) would be too much for one index; windows of such leads
are counted by their hashes instead, spread over all tasks.

Odd input: a null text is empty.  Texts under 200 bytes are kept whole.  Equal
rows count as different places, so copies of a long text are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.llm.common import materialize, passing_tables
from larkspur.sources.tables import read_table

WINDOW, LEAD = 200, 64
LEADS = WINDOW - LEAD + 1
#: A segment has at most this many windows.
SEGMENT_WINDOWS = 137

#: Texts are hashed in blocks of this many windows.
BLOCK = 1 << 16
#: Segments are indexed together up to about this many bytes.
INDEX_BYTES = 1 << 20
#: Leads with more different segments are counted by window hashes.
LARGEST_GROUP = 2000

FACTOR = 0x9E3779B97F4A7C15
POSITION = np.uint64((1 << 20) - 1)


def powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base % 2**64, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


UP, DOWN = powers(FACTOR, BLOCK + 2 * WINDOW), powers(pow(FACTOR, -1, 2**64), BLOCK + 2 * WINDOW)


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from ``starts`` to ``ends``, from the running ``sums`` of a block."""
    x = (sums[ends] - sums[starts]) * DOWN[starts]
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def running_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * UP[:len(data)], out=sums[1:])
    return sums


def segments(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Lead, content hash, first window, number of windows, and whether the lead recurs, of each segment."""
    for begin in range(0, len(data) - WINDOW + 1, BLOCK):
        block = data[begin:begin + BLOCK + WINDOW - 1]
        sums = running_sums(block)
        places = np.arange(len(block) - LEAD + 1)
        hashes = span_hashes(sums, places, places + LEAD)
        least = (hashes & ~POSITION) | places.astype(np.uint64)
        reach = 1
        while 2 * reach <= LEADS:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        least = np.minimum(least[:len(least) - (LEADS - reach)], least[LEADS - reach:])
        value = least >> np.uint64(20)
        starts = np.concatenate([[0], np.flatnonzero(value[1:] != value[:-1]) + 1])
        counts = np.diff(np.append(starts, len(value)))
        parts = -(-counts // SEGMENT_WINDOWS)
        starts = np.repeat(starts - (np.cumsum(parts) - parts) * SEGMENT_WINDOWS, parts) + np.arange(parts.sum()) * SEGMENT_WINDOWS
        ends = np.append(starts[1:], len(value))
        at = (least[starts] & POSITION).astype(np.int64)
        recurs = at != (least[ends - 1] & POSITION).astype(np.int64)
        yield hashes[at], span_hashes(sums, starts, ends + WINDOW - 1), starts + begin, ends - starts, recurs


class RunLengthIndex:
    """A run-length Burrows-Wheeler transform of several strings, with text positions at run ends."""

    def __init__(self, strings: list[bytes]):
        lengths = np.array([len(s) for s in strings])
        self.text = np.frombuffer(b"".join(strings), np.uint8)
        self.starts = np.cumsum(lengths) - lengths
        self.left = np.repeat(self.starts + lengths, lengths) - np.arange(len(self.text))  # bytes to the end of the string
        self.ranks = self.rank_suffixes(int(lengths.max()))
        order = np.argsort(self.ranks[-1][1][:-1], kind="stable")
        before = self.text[order - 1].astype(np.int16)
        before[np.isin(order, self.starts)] = -1
        new_run = np.concatenate([[True], (before[1:] != before[:-1]) | (before[1:] < 0)])
        heads, tails = np.flatnonzero(new_run), np.flatnonzero(np.append(new_run[1:], True))
        self.samples = [(order[heads[1:]], order[heads[1:] - 1]), (order[tails[:-1]], order[tails[:-1] + 1])]

    def rank_suffixes(self, longest: int) -> list[tuple[int, np.ndarray]]:
        """Ranks of all suffixes by their first 7, 14, 28, ... bytes; a string's end comes before any byte."""
        n = len(self.text)
        padded = np.concatenate([self.text, np.zeros(7, np.uint8)]).astype(np.uint64)
        key = np.zeros(n, np.uint64)
        for k in range(7):
            key = (key << np.uint64(8)) | np.where(self.left > k, padded[k:k + n], np.uint64(0))
        key = (key << np.uint64(8)) | np.minimum(self.left, 7).astype(np.uint64)
        reach, ranks = 7, []
        while True:
            order = np.argsort(key)
            ordered = key[order]
            rank = np.zeros(n + 1, np.int64)  # the last place stands for what is past a string's end
            rank[order] = 1 + np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            ranks.append((reach, rank))
            if reach >= longest:
                return ranks
            ahead = rank[np.where(self.left > reach, np.minimum(np.arange(n) + reach, n), n)]
            key = rank[:-1] * (n + 1) + ahead
            reach *= 2

    def match_lengths(self, here: np.ndarray, there: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``here`` and ``there`` share."""
        n, most = len(self.text), np.minimum(self.left[here], self.left[there])
        length = np.zeros(len(here), np.int64)
        for reach, rank in reversed(self.ranks):
            open_ = length < most
            a, b = np.where(open_, here + length, n), np.where(open_, there + length, n)
            length = np.where(open_ & (rank[a] == rank[b]), np.minimum(length + reach, most), length)
        for _ in range(6):
            open_ = length < most
            a, b = np.where(open_, here + length, 0), np.where(open_, there + length, 0)
            same = open_ & (self.text[a] == self.text[b])
            length, most = length + same, np.where(same, most, length)
        return length

    def matching_statistics(self) -> np.ndarray:
        """For each position, the longest match that starts there and anywhere else."""
        places = np.arange(len(self.text))
        longest = np.zeros(len(places), np.int64)
        for here, there in self.samples:
            reached = np.zeros(len(places), np.int64)
            reached[here] = here + self.match_lengths(here, there)
            longest = np.maximum(longest, np.maximum.accumulate(reached) - places)
        return longest


def stretches(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true values begin and end."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def find_segments(docs: DataFrame) -> DataFrame:
    """The segments of every text: ``text_id``, ``lead``, ``content``, first window, windows, and whether the lead recurs."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text_id, text in zip(batch.column("text_id").to_pylist(), batch.column("text")):
                for parts in segments(np.frombuffer(text.as_buffer(), np.uint8)):
                    found.append((np.full(len(parts[0]), text_id), *parts))
            if found:
                columns = [np.concatenate(c) for c in zip(*found)]
                columns[1:3] = [c.view(np.int64) for c in columns[1:3]]
                columns[3:5] = [columns[3].astype(np.int64), columns[4].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["text_id", "lead", "content", "first", "windows", "recurs"])

    long_enough = docs.where(F.octet_length("text") >= WINDOW)
    return long_enough.select("text_id", "text").mapInArrow(find, "text_id long, lead long, content long, first long, windows int, recurs boolean")


def cut_segments(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of each different segment in ``wanted``, once, and how often it was found."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column("text"), batch.column("places").to_pylist()):
                data = text.as_py().encode()
                rows += [(p["lead"], p["content"], data[p["first"]:p["first"] + p["windows"] + WINDOW - 1]) for p in places]
            leads, contents, pieces = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(leads, pa.int64()), pa.array(contents, pa.int64()), pa.array(pieces, pa.binary())], names=["lead", "content", "bytes"])

    one_place = wanted.groupBy("lead", "content").agg(F.min(F.struct("text_id", "first", "windows")).alias("at"), F.count("*").alias("n"))
    by_text = one_place.groupBy("at.text_id").agg(F.collect_list(F.struct("lead", "content", "at.first", "at.windows")).alias("places"))
    texts = docs.select("text_id", "text").join(by_text, "text_id")
    pieces = texts.mapInArrow(cut, "lead long, content long, bytes binary").groupBy("lead", "content").agg(F.any_value("bytes").alias("bytes"))
    return pieces.join(one_place.select("lead", "content", "n"), ["lead", "content"])


def repeats_by_index(pieces: DataFrame) -> DataFrame:
    """The windows of ``pieces`` (``lead``, ``content``, ``bytes``) that stand in several places, as stretches."""

    def index(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        built = RunLengthIndex([piece for _, _, piece in held])
        begins, ends = stretches(built.matching_statistics() >= WINDOW)
        owner = np.searchsorted(built.starts, begins, side="right") - 1
        base = built.starts[owner]
        columns = [np.array([h[k] for h in held], np.int64)[owner] for k in (0, 1)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, begins - base, ends - base)], names=["lead", "content", "from", "to"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for lead, content, piece in zip(*(batch.column(c).to_pylist() for c in ("lead", "content", "bytes"))):
                if size >= INDEX_BYTES and lead != held[-1][0]:
                    yield index(held)
                    held, size = [], 0
                held.append((lead, content, piece))
                size += len(piece)
        if held:
            yield index(held)

    return pieces.repartition("lead").sortWithinPartitions("lead", "content").mapInArrow(find, "lead long, content long, from long, to long")


def repeats_by_hash(pieces: DataFrame) -> DataFrame:
    """The same, from counts of the hashes of all windows."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lead, content, piece in zip(*(batch.column(c).to_pylist() for c in ("lead", "content", "bytes"))):
                places = np.arange(len(piece) - WINDOW + 1)
                hashes = span_hashes(running_sums(np.frombuffer(piece, np.uint8)), places, places + WINDOW).view(np.int64)
                columns = [np.full(len(places), lead), np.full(len(places), content), places, hashes]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lead", "content", "from", "hash"])

    windows = materialize(pieces.mapInArrow(hash_windows, "lead long, content long, from long, hash long"), "windows")
    repeated = windows.groupBy("lead", "hash").count().where("count > 1").select("lead", "hash")
    return windows.join(repeated, ["lead", "hash"]).select("lead", "content", "from", (F.col("from") + 1).alias("to"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``text_id`` and stretches of windows (``from``, ``to``) that stand in several places."""
    with passing_tables(docs.sparkSession):
        found = materialize(find_segments(docs), "segments")
        leads = found.groupBy("lead").agg(
            F.count("*").alias("places"), F.min("content").alias("_least"), F.max("content").alias("_most"), F.max("recurs").alias("_recurs")
        ).where("places > 1 OR _recurs").select("lead", ((F.col("places") > 1) & (F.col("_least") == F.col("_most"))).alias("alike"))
        shared = materialize(found.join(leads, "lead"), "shared-segments")
        mixed = shared.where("NOT alike")
        pieces = materialize(cut_segments(docs, mixed), "pieces")
        groups = pieces.groupBy("lead").agg((F.count("*") > LARGEST_GROUP).alias("large")).where("large").select("lead")
        known = (
            repeats_by_index(pieces.join(groups, "lead", "left_anti")).unionByName(repeats_by_hash(pieces.join(groups, "lead", "left_semi")))
            .unionByName(pieces.where("n > 1").select("lead", "content", F.lit(0).cast("long").alias("from"), (F.octet_length("bytes") - WINDOW + 1).cast("long").alias("to")))
        )
        edges = mixed.join(known, ["lead", "content"]).select("text_id", (F.col("first") + F.col("from")).alias("from"), (F.col("first") + F.col("to")).alias("to"))
        whole = shared.where("alike").select("text_id", F.col("first").alias("from"), (F.col("first") + F.col("windows")).alias("to"))
        return materialize(whole.union(edges).distinct(), "repeated-windows", keep=True)


def remove_repeats(docs: DataFrame, text: str = "text", whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept``, the bytes of ``text`` that are left, ``n_bytes``, ``n_removed`` and ``n_spans``.

    With ``whole_characters`` a character goes if any of its bytes does, so
    that ``kept`` is text again.  Input columns with one of these names are replaced.
    """
    added = T.StructType().add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    names = [c for c in docs.columns if c.lower() not in {text, *added.names}]
    schema = T.StructType([docs.schema[c] for c in names] + added.fields)
    content = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(F.struct(*names).alias("row"), content.alias("text"), F.xxhash64(content, F.octet_length(content)).alias("text_id"))
    spans = repeated_windows(texts).groupBy("text_id").agg(F.collect_list(F.struct("from", "to")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for content, spans in zip(batch.column("text"), batch.column("spans")):
                data = np.frombuffer(content.as_buffer() or b"", np.uint8)
                if not spans.is_valid:
                    results.append((data.tobytes(), len(data), 0, 0))
                    continue
                begins, ends = (pc.struct_field(spans.values, k).to_numpy(zero_copy_only=False) for k in (0, 1))
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, begins, 1)
                np.add.at(depth, ends + WINDOW - 1, -1)
                removed = np.cumsum(depth)[:-1] > 0
                if whole_characters:
                    character = np.cumsum((data & 0xC0) != 0x80) - 1
                    removed = np.isin(character, character[removed])
                results.append((data[~removed].tobytes(), len(data), int(removed.sum()), len(stretches(removed)[0])))
            row = batch.column("row")
            columns = [row.field(k) for k in range(len(names))]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array([r[k] for r in results], t) for k, t in enumerate((pa.binary(), pa.int64(), pa.int64(), pa.int64())))], names=schema.names)

    return texts.join(spans, "text_id", "left").select("row", "text", "spans").mapInArrow(cut, schema)


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that stand elsewhere too."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
