"""Byte-level BPE encoding and decoding with finite-state machines.

Encoding.  The tokens of a text's first ``i`` bytes end in one certain token, and two
tokens may stand side by side only if BPE splits their joined bytes just there.  So
the last token at ``i`` is the one token ending at ``i`` that may follow the last
token at its own start.  A state of the transducer is all that later bytes can depend
on: the positions from which a longer token may still begin, and the last token at each.
A step yields the last token at the new position.  Once no earlier position is open, the
tokens up to here are certain; walking back from token to token gives them.  States are
built when first reached, and the table of states has a bounded size.

Decoding joins the tokens' bytes; ``Utf8Stream`` turns byte chunks of any cut into text.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.worker import kept
from trafficlens.sources.tables import read_table

#: Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_STATES = 150_000
MAX_PIECES = 250_000
#: After so many bytes of one piece, certain tokens are given out before its end.
LONG_PIECE = 4096
#: Texts handled at a time, so that their ids fit in little memory.
ROWS = 200
DECODED = "ids array<int>, decoded binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Bytes in, token ids out, for one rank table that holds all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks = ranks
        self.openings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.max_states = max_states
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.parts: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int, int]]] = {}
        self.clear()

    def clear(self) -> None:
        #: A state: for each open position, the bytes since it and the token before it.
        self.states: list[tuple[tuple[bytes, bytes | None], ...]] = []
        self.numbers: dict[tuple, int] = {}
        #: By state and byte: the next state, and the id and length of the last token there.
        self.moves: dict[int, tuple[int, int, int]] = {}
        self.start = self.number(((b"", None),))

    def number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens that BPE joins last to make ``token``.

        None for single bytes; a pair of empty strings if BPE never makes the token.
        """
        if token not in self.parts:
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, len(self.ranks)), i)
                               for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank >= self.ranks[token]:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.parts[token] = None if len(parts) == 1 else tuple(parts) if len(parts) == 2 else (b"", b"")
        return self.parts[token]

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int, int]]:
        """The tokens at one end of ``token`` while BPE builds it, the last one first.

        Each comes with the ranks at which it is made and at which it is joined on.
        """
        key = (token, side)
        if key not in self.edges:
            found, part, used = [], token, len(self.ranks)
            while part:
                halves = self.halves(part)
                made = self.ranks[part] if halves else -1
                found.append((part, made, used))
                part, used = halves[side] if halves else b"", made
            self.edges[key] = found
        return self.edges[key]

    def may_follow(self, before: bytes | None, token: bytes) -> bool:
        """Whether BPE keeps ``before`` and ``token`` apart where they meet."""
        if self.halves(token) == (b"", b""):
            return False
        if before is None:
            return True
        pair = (before, token)
        if pair not in self.pairs:
            if len(self.pairs) >= 2 * self.max_states:
                self.pairs.clear()
            ranks, none = self.ranks, len(self.ranks)
            # two neighbours are joined if both exist by then and neither is joined elsewhere first
            self.pairs[pair] = not any(
                max(made_a, made_b) < (rank := ranks.get(a + b, none)) < used_a and rank <= used_b and rank < none
                for a, made_a, used_a in self.edge(before, 1) for b, made_b, used_b in self.edge(token, 0)
                if made_a < used_b and made_b < used_a)
        return self.pairs[pair]

    def move(self, state: int, byte: int) -> tuple[int, int, int]:
        ended, kept, last = None, [], bytes((byte,))
        for since, before in self.states[state]:
            since += last
            if ended is None and since in self.ranks and self.may_follow(before, since):
                ended = since
            if since in self.openings:
                kept.append((since, before))
        return self.number((*kept, (b"", ended))), self.ranks[ended], len(ended)

    def encode(self, data: bytes) -> list[int]:
        if len(self.states) > self.max_states:
            self.clear()
        ids: list[int] = []
        path: list[tuple[int, int, int]] = []
        state, moves = self.start, self.moves
        for at in range(0, len(data), LONG_PIECE):
            for byte in data[at:at + LONG_PIECE]:
                key = state << 8 | byte
                step = moves.get(key)
                if step is None:
                    step = moves[key] = self.move(state, byte)
                path.append(step)
                state = step[0]
            if len(self.states[state]) == 1 or at + LONG_PIECE >= len(data):
                certain, i = [], len(path) - 1
                while i >= 0:
                    _, token, length = path[i]
                    certain.append(token)
                    i -= length
                ids += certain[::-1]
                path = []
        return ids


class Pieces(dict):
    """The ids of pieces seen so far; words repeat, so most are looked up."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, piece: str) -> Sequence[int]:
        ids = self.transducer.encode(piece.encode())
        if len(piece) < 64:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = ids = tuple(ids)  # the garbage collector passes over tuples of numbers
        return ids


def pieces_of(ranks: frozenset) -> Pieces:
    """One table of pieces for all encoding tasks that a Python worker runs in a row."""
    return kept(("pieces", ranks), lambda: Pieces(Transducer(dict(ranks))))


class Utf8Stream:
    """Text from byte chunks that may end inside a character.

    Bytes that can't belong to UTF-8 become U+FFFD; ``end`` closes a cut character.
    """

    def __init__(self) -> None:
        self.machine = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, chunk: bytes) -> str:
        return self.machine.decode(chunk)

    def end(self) -> str:
        return self.machine.decode(b"", final=True)


def decode_stream(ids: Iterable[int], tokens: dict[int, bytes]) -> Iterator[str]:
    """The text of ``ids`` piece by piece, each as soon as its characters are complete."""
    stream = Utf8Stream()
    yield from filter(None, (stream.feed(tokens[i]) for i in ids))
    yield from filter(None, (stream.end(),))


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS))


Batches = Iterator[pa.RecordBatch]


def encoder(ranks: dict[bytes, int], id_col: str) -> Callable[[Batches], Batches]:
    """Turns batches of an id and a text into batches of ``id_col`` and ``ids``."""
    table = frozenset(ranks.items())

    def encode(batches: Batches) -> Batches:
        pieces, split = pieces_of(table), regex.compile(SPLIT_PATTERN).findall
        for batch in slices(batches):
            own = [np.fromiter(chain.from_iterable(map(pieces.__getitem__, split(text or ""))), np.int32)
                   for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, own)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *own])))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=[id_col, "ids"])

    return encode


def decoder(ranks: dict[bytes, int], id_col: str) -> Callable[[Batches], Batches]:
    """Adds ``decoded`` to batches of ``id_col`` and ``ids``."""
    tokens = {rank: token for token, rank in ranks.items()}

    def decode(batches: Batches) -> Batches:
        for batch in slices(batches):
            data = [b"".join(map(tokens.__getitem__, ids.values.to_numpy().tolist())) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())],
                                             names=[id_col, "ids", "decoded"])

    return decode


def encode_texts(df: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (array of int), one row for each row of ``df``.

    Texts are encoded whole, without special tokens; a null or empty text has no ids.
    """
    source = df.select(id_col, text_col)
    return source.mapInArrow(encoder(ranks, id_col), f"`{id_col}` {source.schema[0].dataType.simpleString()}, ids array<int>")


def decode_ids(df: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id") -> DataFrame:
    """``df`` of ``encode_texts`` with ``decoded``, the bytes that the ids stand for."""
    source = df.select(id_col, "ids")
    return source.mapInArrow(decoder(ranks, id_col), f"`{id_col}` {source.schema[0].dataType.simpleString()}, {DECODED}")


def round_trip(df: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``decode_ids`` of ``encode_texts``, with one Python worker for each task instead of two."""
    encode, decode = encoder(ranks, id_col), decoder(ranks, id_col)
    source = df.select(id_col, text_col)
    return source.mapInArrow(lambda batches: decode(encode(batches)),
                             f"`{id_col}` {source.schema[0].dataType.simpleString()}, {DECODED}")


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The multilingual rank table in ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token count and the digests of its ids and of the bytes they decode to."""
    ranks = vocabulary()
    coded = round_trip(read_table(spark, sf_dir, "documents"), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
