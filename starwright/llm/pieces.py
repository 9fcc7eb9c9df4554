"""SentencePiece BPE encoding and decoding in numpy merge rounds.

A text becomes words, each a run of spaces with what follows it; no piece of a
BPE model reaches over the end of one, so words are encoded on their own, and
each different word once. The symbols of all new words lie in one flat array.
A round finds the best-ranked pair of every word, merges its occurrences from
left to right at the same time and compacts the array; words without a pair
left drop out. Characters without a piece of their own become byte pieces.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.texts import per_text, struct_of

SPACE = "▁"  # stands for a blank inside pieces
UNKNOWN_TEXT = " ⁇ "  # what the unknown piece decodes to
NO_RANK = np.iinfo(np.int32).max

# Different words that a task remembers with their ids before it starts anew.
MOST_WORDS = 150_000


class PieceTable:
    """A BPE model's pieces as lookup tables, read once from the serialised model."""

    def __init__(self, model: bytes):
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = reader.get_piece_size()
        pieces = [reader.id_to_piece(i) for i in range(size)]
        self.begin, self.end, self.unknown = reader.bos_id(), reader.eos_id(), reader.unk_id()
        self.byte_ids = np.full(256, self.unknown, dtype=np.int64)
        self.is_byte = np.zeros(size, dtype=bool)
        self.ids: dict[str, int] = {}
        self.texts: list[bytes] = [b""] * size
        for i, piece in enumerate(pieces):
            if reader.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte_ids[value], self.is_byte[i], self.texts[i] = i, True, bytes([value])
            elif i == self.unknown:
                self.texts[i] = UNKNOWN_TEXT.encode()
            elif not reader.is_control(i) and not reader.is_unused(i):
                if "\n" in piece or SPACE in piece.lstrip(SPACE):
                    raise ValueError(f"piece {piece!r} spans words; this encoder takes words one by one")
                self.ids[piece] = i
                self.texts[i] = piece.replace(SPACE, " ").encode()
        # Pieces by falling score; equal scores share a rank.
        scores = {i: -reader.get_score(i) for i in self.ids.values()}
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values())))}
        self.rank = np.full(size, NO_RANK, dtype=np.int64)
        for i, score in scores.items():
            self.rank[i] = ranks[score]
        # Every way to build a piece from two others, as a sorted table of pairs.
        pairs = [
            (left * size + right, i)
            for piece, i in self.ids.items()
            for cut in range(1, len(piece))
            if (left := self.ids.get(piece[:cut])) is not None and (right := self.ids.get(piece[cut:])) is not None
        ]
        pairs.sort()
        self.size = size
        self.pair_keys = np.array([key for key, _ in pairs] + [np.iinfo(np.int64).max], dtype=np.int64)
        self.pair_ids = np.array([i for _, i in pairs] + [0], dtype=np.int64)
        # A merged piece that may at once take part in a merge of better rank:
        # then only its first occurrence is merged in a round.
        self.one_by_one = np.zeros(size, dtype=bool)
        for key, i in pairs:
            for part in divmod(key, size):
                if len(pieces[part]) > 1 and self.rank[i] <= self.rank[part]:
                    self.one_by_one[part] = True
        # The piece of each character. Those without one keep their negated code
        # point, less one, and merge with nothing.
        self.of_character = -np.arange(0x110000, dtype=np.int64) - 1
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = i

    def merged(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair makes, and its rank (NO_RANK: none)."""
        key = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.searchsorted(self.pair_keys, key)
        ids = self.pair_ids[at]
        return ids, np.where(self.pair_keys[at] == key, self.rank[ids], NO_RANK)


@lru_cache(maxsize=4)
def piece_table(model: bytes) -> PieceTable:
    return PieceTable(model)


def merge_words(table: PieceTable, words: Sequence[str]) -> list[bytes]:
    """The packed piece ids of each word, blanks already written as the space mark."""
    if not words:
        return []
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    symbol = table.of_character[np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")]
    word = np.repeat(np.arange(len(words)), lengths)
    finished: list[tuple[np.ndarray, np.ndarray]] = []
    made, rank = _pairs(table, symbol, word)
    while len(symbol):
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        sizes = np.diff(np.append(starts, len(word)))
        best = np.minimum.reduceat(rank, starts)
        going = best < NO_RANK
        if not going.all():
            stay = np.repeat(going, sizes)
            finished.append((word[~stay], symbol[~stay]))
            symbol, word, made, rank = symbol[stay], word[stay], made[stay], rank[stay]
            best, sizes = best[going], sizes[going]
            if not len(symbol):
                break
        hit = np.flatnonzero(rank == np.repeat(best, sizes))
        # Of a run of overlapping pairs every second one is merged, from the left.
        run = np.append(True, hit[1:] != hit[:-1] + 1)
        first = np.maximum.accumulate(np.where(run, hit, 0))
        take = (hit - first) % 2 == 0
        later = np.append(False, word[hit[1:]] == word[hit[:-1]])
        take &= ~(later & table.one_by_one[made[hit]])
        hit = hit[take]
        symbol[hit] = made[hit]
        keep = np.ones(len(symbol), dtype=bool)
        keep[hit + 1] = False
        place = np.cumsum(keep) - 1
        symbol, word, made, rank = symbol[keep], word[keep], made[keep], rank[keep]
        # Only pairs next to a merge have changed.
        near = np.zeros(len(symbol), dtype=bool)
        near[place[hit]] = True
        near[:-1] |= near[1:]
        changed = np.flatnonzero(near)
        made[changed], rank[changed] = _pairs(table, symbol, word, changed)
    words_done = np.concatenate([w for w, _ in finished])
    ids = np.concatenate([s for _, s in finished])
    by = np.argsort(words_done, kind="stable")
    ids, words_done = ids[by], words_done[by]
    if (ids < 0).any():
        ids, words_done = _as_bytes(table, ids, words_done)
    packed = ids.astype("<u4").tobytes()
    ends = (4 * np.searchsorted(words_done, np.arange(len(words) + 1))).tolist()
    return [packed[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _pairs(table: PieceTable, symbol: np.ndarray, word: np.ndarray, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each symbol, or those at ``at``: what it makes with the next one of its word."""
    at = np.arange(len(symbol)) if at is None else at
    after = np.minimum(at + 1, len(symbol) - 1)
    alone = (after == at) | (word[after] != word[at])
    return table.merged(symbol[at], np.where(alone, -1, symbol[after]))


def _as_bytes(table: PieceTable, ids: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Writes characters without a piece as the byte pieces of their UTF-8 form."""
    missing = np.flatnonzero(ids < 0)
    spelled = [chr(-int(i) - 1).encode() for i in ids[missing]]
    widths = np.ones(len(ids), dtype=np.int64)
    widths[missing] = [len(s) for s in spelled]
    out = np.repeat(ids, widths)
    out[out < 0] = table.byte_ids[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
    return out, np.repeat(words, widths)


# A word: blanks and what follows them, or a line break, which no piece spans.
WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class Encoder:
    """Encodes texts, remembering the words it has seen."""

    def __init__(self, model: bytes):
        self.table = piece_table(model)
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as packed little-endian unsigned 32-bit integers, with begin and end ids."""
        split = [WORD.findall(SPACE + t.decode().replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > MOST_WORDS:
            self.known = {}
        new = list({w for words in split for w in words if w not in self.known})
        if new:
            self.known.update(zip(new, merge_words(self.table, new), strict=True))
        begin, end = (np.array([i], dtype="<u4").tobytes() for i in (self.table.begin, self.table.end))
        return [b"".join([begin, *map(self.known.__getitem__, words), end]) for words in split]


@lru_cache(maxsize=1)
def process_encoder(model: bytes) -> Encoder:
    """The encoder of this Python process, which its tasks use one after the other."""
    return Encoder(model)


def decode(table: PieceTable, packed: bytes) -> str:
    """The text of packed ids, without the blank that encoding puts in front."""
    ids = np.frombuffer(packed, dtype="<u4")
    texts = table.texts
    spelled = b"".join([texts[i] for i in ids.tolist()])
    if len(ids):
        shown = ids[(ids != table.begin) & (ids != table.end)]
        if len(shown) and not table.is_byte[shown[0]] and shown[0] != table.unknown and spelled[:1] == b" ":
            spelled = spelled[1:]
    try:
        return spelled.decode()
    except UnicodeDecodeError:
        return _lenient(spelled)


def _lenient(spelled: bytes) -> str:
    """UTF-8 with the replacement character for every byte that is part of no character."""
    out, at = [], 0
    while at < len(spelled):
        try:
            out.append(spelled[at:].decode())
            break
        except UnicodeDecodeError as wrong:
            out.append(spelled[at : at + wrong.start].decode() + "�")
            at += wrong.start + 1
    return "".join(out)


def round_trip(text: Column, model: bytes) -> Column:
    """Struct of a text's piece ids and the text that these decode to.

    ``ids`` holds packed little-endian unsigned 32-bit integers, with begin and
    end ids, which add nothing to ``decoded``.
    """

    def start():
        encoder = process_encoder(model)

        def both(texts: list[bytes]) -> pa.Array:
            ids = encoder(texts)
            return struct_of(ids=pa.array(ids, pa.binary()), decoded=pa.array([decode(encoder.table, x) for x in ids], pa.string()))

        return both

    return per_text(start, "struct<ids: binary, decoded: string>")(text)


def encode_documents(docs: DataFrame, model: bytes, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """(id, ids, decoded) of each row: packed piece ids and the text they decode to.

    Null and empty texts give only the begin and end ids and decode to an
    empty text. Other columns are left out.
    """
    found = docs.select(F.col(id_column), round_trip(F.col(text_column), model).alias("found"))
    return found.select(id_column, "found.*")
