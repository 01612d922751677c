"""Training sequences of a fixed length: tokenize documents, then pack the pieces.

Documents longer than a sequence are cut into full-length pieces, the first
piece taking the remainder.  Pieces are then placed in the order of given
columns, or else as they are read, by bounded-space best-fit: a fixed number of open sequences is indexed by free
space in a bitset; a piece goes where it leaves the least space, and when too
many sequences are open the fullest closes first.

Odd input: a null or empty text is one piece that holds the end token only.
Repeated rows are packed once each.  Input columns named like an output column
are replaced.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.llm.common import materialize
from larkspur.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_TOKEN = 2

#: Strings that the vocabulary keeps as one token wherever they stand in a text.
ADDED_TOKENS = {"<|endoftext|>": 50256}

#: How byte-level BPE splits a text before merging; possessive, so equal to the usual pattern but faster.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

WHITE = r"[\t-\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: Where tokens may span a space that does not start a word, or do not follow from the words alone: such texts are encoded whole.
NOT_BY_WORD = "|".join([f"{WHITE} {WHITE}", f"{WHITE} $", *map(re.escape, ADDED_TOKENS)])

#: Texts are tokenized in blocks of about this many bytes.
BLOCK_BYTES = 16 << 20


@functools.lru_cache(maxsize=2)
def byte_bpe(ranks_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file, and the number of bytes of every token."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS), sizes


def token_ids(texts: pa.Array, ranks_file: bytes, end_token: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``texts`` one after the other, each with ``end_token``, and their numbers.

    Tokens never cross the space before a word, so each distinct word of the
    block is encoded once and its ids are copied to every place it stands.
    """
    encoder, sizes = byte_bpe(ranks_file)
    whole = pc.match_substring_regex(texts, NOT_BY_WORD)
    words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    encoded = words.values.dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    starts_of_text = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()

    spaced = pc.match_substring_regex(encoded.dictionary, f"^$|^{WHITE}|{WHITE}$").to_numpy(zero_copy_only=False)
    vocabulary = encoded.dictionary.to_pylist()
    plain = [w for w, s in zip(vocabulary, spaced) if not s]
    ids = np.array(encoder.encode_ordinary(" " + " ".join(plain)) if plain else [], np.uint32)
    word_bytes = pc.binary_length(encoded.dictionary).to_numpy(zero_copy_only=False)[~spaced].astype(np.int64) + 1
    counts = np.empty(len(vocabulary), np.int64)
    counts[~spaced] = np.diff(np.searchsorted(np.cumsum(sizes[ids]), np.cumsum(word_bytes), side="right"), prepend=0)

    firsts = [t if w else t.partition(" ")[0] for t, w in zip(texts.to_pylist(), whole.to_pylist())]
    apart = encoder.encode_batch([" " + w for w, s in zip(vocabulary, spaced) if s] + firsts, num_threads=1, allowed_special="all")
    apart.append([end_token])
    apart_counts = np.array([len(a) for a in apart], np.int64)
    n_spaced = int(spaced.sum())
    counts[spaced] = apart_counts[:n_spaced]

    starts = np.empty(len(vocabulary), np.int64)
    starts[~spaced] = np.cumsum(counts[~spaced]) - counts[~spaced]
    apart_starts = len(ids) + np.cumsum(apart_counts) - apart_counts
    starts[spaced] = apart_starts[:n_spaced]
    pool = np.concatenate([ids, np.fromiter((i for a in apart for i in a), np.uint32, int(apart_counts.sum()))])
    starts = np.concatenate([starts, apart_starts[n_spaced:]])
    counts = np.concatenate([counts, apart_counts[n_spaced:]])

    codes[starts_of_text] = len(vocabulary) + np.arange(len(texts))
    codes = np.insert(codes, np.append(starts_of_text[1:], len(codes)), len(counts) - 1)
    lengths = counts[codes]
    ends = np.cumsum(lengths)
    from_pool = np.repeat(starts[codes] - ends + lengths, lengths) + np.arange(ends[-1])
    text_ends = ends[np.append(starts_of_text[1:], len(codes) - len(texts)) + np.arange(len(texts))]
    return pool[from_pool], np.diff(text_ends, prepend=0)


def tokenized_pieces(docs: DataFrame, ranks_file: bytes, text: str = "text", size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """One row for each piece of at most ``size`` tokens, in the order of ``docs``.

    Adds ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length`` and ``ids``, the token ids as little-endian 32-bit numbers.
    """
    added = T.StructType().add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    kept = [c for c in docs.columns if c.lower() not in {text, *added.names}]
    schema = T.StructType([docs.schema[c] for c in kept] + added.fields)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(text), "")
            blocks = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // BLOCK_BYTES
            cuts = np.flatnonzero(np.diff(blocks, prepend=-1)) if len(texts) else []
            for begin, end in zip(cuts, [*cuts[1:], len(texts)]):
                ids, totals = token_ids(texts[begin:end], ranks_file, end_token)
                pieces = -(-totals // size)
                row = np.repeat(np.arange(len(totals)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = np.where(piece == 0, 0, totals[row] - (pieces[row] - piece) * size)
                length = np.where(piece == 0, totals[row] - (pieces[row] - 1) * size, size)
                offsets = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
                columns = [batch.column(c).take(pa.array(row + begin)) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), packed], names=schema.names)

    return docs.select(*kept, text).mapInArrow(tokenize, schema)


def best_fit(lengths: list[int], capacity: int, open_limit: int) -> tuple[list[int], list[int]]:
    """The sequence and the offset of each piece, in the order given."""
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, n_open, n_sequences = 0, 0, 0  # bit s of spaces: a sequence with s free tokens is open
    sequences, offsets = [], []
    for length in lengths:
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
            n_open -= 1
        else:
            space, sequence = capacity, n_sequences
            n_sequences += 1
        sequences.append(sequence)
        offsets.append(capacity - space)
        left = space - length
        if left:
            if n_open == open_limit:
                fullest = (spaces & -spaces).bit_length() - 1
                by_space[fullest].pop()
                if not by_space[fullest]:
                    spaces ^= 1 << fullest
                n_open -= 1
            by_space[left].append(sequence)
            spaces |= 1 << left
            n_open += 1
    return sequences, offsets


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_limit: int = 4096, pieces_per_task: int = 200_000, order: Sequence[str] = ()
) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and the ``offset`` where each ``length`` is placed.

    Pieces are packed in runs of about ``pieces_per_task`` neighbours, so
    tasks stay small at any size and neighbours share sequences.  Neighbours
    are told by the columns ``order``, which the result leaves out.  Without
    them they are as read, and files are not always read in the order written.
    """
    kept = [c for c in pieces.columns if c.lower() not in {"sequence_id", "offset"}]
    stored = materialize(pieces.select(*kept, F.monotonically_increasing_id().alias("_order")), "pieces")
    tasks = max(1, -(-stored.count() // pieces_per_task))
    by = [*order, "_order"]
    ordered = stored.repartitionByRange(tasks, *by).sortWithinPartitions(*by).drop(*by)
    schema = T.StructType([*ordered.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        batches = list(batches)
        if not batches:
            return
        lengths = [n for batch in batches for n in batch.column("length").to_pylist()]
        sequences, offsets = best_fit(lengths, capacity, open_limit)
        done = 0
        for batch in batches:
            now = slice(done, done + len(batch))
            done += len(batch)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.array(sequences[now], np.int64) + first), pa.array(offsets[now], pa.int64())], names=schema.names
            )

    return ordered.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, order: Sequence[str] = (), carried: Sequence[str] = ()) -> DataFrame:
    """Where every piece of every document stands, with a checksum of its token ids.

    Documents are packed in the order of the columns ``order``; every piece has its document's ``carried`` columns.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        pieces = tokenized_pieces(docs.select("doc_id", "text", *carried, *order), file.read())
    return pack_pieces(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"), order=order)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
