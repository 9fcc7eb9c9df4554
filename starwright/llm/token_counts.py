"""Token counts from a finite-state transducer compiled from a BPE vocabulary.

BPE is local: a row of pieces is the encoding of a text exactly if each piece
and the next one are what their own two texts encode to. So while a text is read,
the encoding of the part read so far ends in one known piece, and what may
still change it is finite: for each piece that has begun but not ended, its
beginning (a node of the vocabulary's trie), the piece before it, and how many
pieces stood there. That is the transducer's state. A transition reads one
character and carries how many pieces the encoding gains or loses by it.

Words are cut into chunks. The map of a chunk takes the state before it to the
state after it and the tokens between. The chunks of all new words of a slice go
through the transducer together, one character at a time. Most words are one chunk
and start in the start state. For longer ones, maps are worked out for every
state that may stand before a chunk, and composed by a prefix scan in
logarithmically many steps. A word's end brings the machine back to its start, so the
counts of a text's words add up.
"""

from __future__ import annotations

import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.pieces import SPACE, WORD, PieceTable, piece_table
from starwright.llm.texts import per_text

# Words whose counts a process remembers before it starts anew.
MOST_WORDS = 400_000

# Longer words are cut into chunks of this many characters.
CHUNK = 64

# Open pieces as (trie node, piece before it, pieces up to there less those up to here).
State = tuple[tuple[int, int, int], ...]
START: State = ((0, -1, 0),)


class Transducer:
    def __init__(self, table: PieceTable):
        self.table = table
        self.ids, rank = table.ids, table.rank.tolist()
        # The two pieces whose merge completes a piece, if its text encodes to it.
        self.left, self.right = np.full((2, table.size), -1, dtype=np.int64)
        for piece, i in self.ids.items():
            self.left[i], self.right[i] = self._last_merge(piece, rank) or (-1, -1)
        # The trie of all pieces that encode to themselves.
        child: dict[tuple[int, int], int] = {}
        piece_at = [-1]
        for piece, i in self.ids.items():
            if len(piece) > 1 and self.left[i] < 0:
                continue
            node = 0
            for character in map(ord, piece):
                if (node, character) not in child:
                    child[node, character] = len(piece_at)
                    piece_at.append(-1)
                node = child[node, character]
            piece_at[node] = i
        edges = sorted((node << 21 | character, to) for (node, character), to in child.items())
        self.edges, self.to = np.array(edges + [(np.iinfo(np.int64).max, -1)], dtype=np.int64).T.copy()
        self.piece_at = np.array(piece_at, dtype=np.int64)
        self.inner = np.zeros(len(piece_at), dtype=bool)
        self.inner[[node for node, _ in child]] = True

    def _last_merge(self, piece: str, rank: list[int]) -> tuple[int, int] | None:
        parts = list(piece)
        while len(parts) > 2:
            joined = [self.ids.get(a + b) for a, b in zip(parts, parts[1:])]
            best, at = min((float("inf") if i is None else rank[i], at) for at, i in enumerate(joined))
            if best == float("inf"):
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (self.ids[parts[0]], self.ids[parts[1]]) if len(parts) == 2 and parts[0] in self.ids and parts[1] in self.ids else None

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the texts of two pieces, one after the other, encode to just these two.

        Goes back merge by merge, the latest first, and looks whether the two
        symbols at the border would have merged before. Negative pieces merge with nothing.
        """
        fits = np.ones(len(left), dtype=bool)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        left, right = left[open_], right[open_]
        until = np.full(len(open_), np.iinfo(np.int64).max)
        rank = self.table.rank
        while len(open_):
            before = 2 * self.table.merged(left, right)[1] < np.minimum(until, 2 * np.int64(np.iinfo(np.int32).max))
            fits[open_[before]] = False
            by_left, by_right = self.left[left] >= 0, self.left[right] >= 0
            going = ~before & (by_left | by_right)
            open_, left, right, by_left, by_right = open_[going], left[going], right[going], by_left[going], by_right[going]
            undo_left = by_left & (~by_right | (rank[left] > rank[right]))
            # At equal rank the border pair, being further left, merges first.
            until = np.where(undo_left, 2 * rank[left], 2 * rank[right] + 1)
            left, right = np.where(undo_left, self.right[left], left), np.where(undo_left, right, self.left[right])
        return fits

    def run(self, chunks: list[str], entries: list[State] | None = None) -> tuple[np.ndarray, list[State]]:
        """Tokens gained in each chunk, and the state after it.

        Without ``entries`` all chunks begin in the start state, and states after them are left out.
        """
        lengths = np.fromiter(map(len, chunks), dtype=np.int64, count=len(chunks))
        codes = np.frombuffer("".join(chunks).encode("utf-32-le"), dtype="<u4").astype(np.int64)
        chunk = np.repeat(np.arange(len(chunks)), lengths)
        # Borders between characters: a chunk has one more of them than characters.
        ends = np.cumsum(lengths)
        first = ends - lengths + np.arange(len(chunks))
        opened = [(i, *piece) for i, state in enumerate(entries or []) for piece in state]
        owner, nodes, before, counts = np.array(opened, dtype=np.int64).reshape(-1, 4).T
        last = np.concatenate([np.full(len(codes) + len(chunks), -1), before])
        count = np.concatenate([np.zeros(len(codes) + len(chunks), dtype=np.int64), counts])
        at_root = nodes == 0
        last[first[owner[at_root]]] = before[at_root]
        # Every piece of the trie that begins at a border or was open before.
        at = np.concatenate([np.arange(len(codes)), (ends - lengths)[owner[~at_root]]])
        node = np.concatenate([np.zeros(len(codes), dtype=np.int64), nodes[~at_root]])
        begin = np.concatenate([np.arange(len(codes)) + chunk, len(codes) + len(chunks) + np.flatnonzero(~at_root)])
        found, left_open = [], [(np.arange(len(chunks)), np.zeros(len(chunks), dtype=np.int64), first + lengths)]
        unknown = np.flatnonzero(self.table.of_character[codes] < 0)
        # A character without a piece: its bytes are pieces that merge with nothing.
        widths = 1 + (codes[unknown] > 0x7F) + (codes[unknown] > 0x7FF) + (codes[unknown] > 0xFFFF)
        found.append((unknown + chunk[unknown] + 1, unknown + chunk[unknown], np.full(len(unknown), -1), widths))
        while len(at):
            key = node << 21 | codes[at]
            place = np.searchsorted(self.edges, key)
            on = self.edges[place] == key
            at, begin, node = at[on], begin[on], self.to[place[on]]
            piece = self.piece_at[node]
            ended = piece >= 0
            found.append((at[ended] + chunk[at[ended]] + 1, begin[ended], piece[ended], np.ones(ended.sum(), dtype=np.int64)))
            inner = self.inner[node]
            at, begin, node = at[inner], begin[inner], node[inner]
            over = at + 1 == ends[chunk[at]]
            if entries is not None:
                left_open.append((chunk[at[over]], node[over], begin[over]))
            at, begin, node = at[~over] + 1, begin[~over], node[~over]
        end, begin, piece, gained = map(np.concatenate, zip(*found, strict=True))
        # One character at a time, for all chunks: which piece the encoding ends in there.
        column = end - first[np.searchsorted(first, end, side="right") - 1]
        order = np.argsort(column, kind="stable")
        end, begin, piece, gained = end[order], begin[order], piece[order], gained[order]
        steps = np.searchsorted(column[order], np.arange(1, lengths.max(initial=0) + 2))
        for low, high in zip(steps[:-1], steps[1:], strict=True):
            here = slice(low, high)
            fits = self.fit(last[begin[here]], piece[here])
            to, since = end[here][fits], begin[here][fits]
            last[to] = piece[here][fits]
            count[to] = count[since] + gained[here][fits]
        total = count[first + lengths]
        if entries is None:
            return total, []
        after: list[list] = [[] for _ in chunks]
        owner, node, begin = map(np.concatenate, zip(*left_open, strict=True))
        for i, *piece in zip(owner.tolist(), node.tolist(), last[begin].tolist(), (count[begin] - total[owner]).tolist(), strict=True):
            after[i].append(tuple(piece))
        return total, [tuple(sorted(state)) for state in after]

    def count(self, words: list[str]) -> np.ndarray:
        """The tokens of each word."""
        counts = np.zeros(len(words), dtype=np.int64)
        long = [i for i, word in enumerate(words) if len(word) > CHUNK]
        short = [i for i, word in enumerate(words) if len(word) <= CHUNK]
        if short:
            counts[short] = self.run([words[i] for i in short])[0]
        if long:
            counts[long] = self._composed([[words[i][at : at + CHUNK] for at in range(0, len(words[i]), CHUNK)] for i in long])
        return counts

    def _composed(self, words: list[list[str]]) -> np.ndarray:
        """The tokens of words of several chunks: their maps, composed by a prefix scan."""
        row = [chunk for word in words for chunk in word]
        heads = np.cumsum([0] + [len(word) for word in words])
        last = set((heads[1:] - 1).tolist())
        # The states that may stand before each chunk: at first the start state, then those that
        # the chunk before leads to. States hardly ever matter for long, so this soon stops.
        maps: dict[tuple[str, State], tuple[int, State]] = {}
        before: list[dict[State, int]] = [{START: 0} for _ in row]
        reached = [(i, START) for i in range(len(row))]
        while reached:
            new = [key for key in dict.fromkeys((row[i], state) for i, state in reached) if key not in maps]
            if new:
                gained, states = self.run([chunk for chunk, _ in new], [state for _, state in new])
                maps.update(zip(new, zip(gained.tolist(), states, strict=True), strict=True))
            following = ((i + 1, maps[row[i], state][1]) for i, state in reached if i not in last)
            reached = []
            for i, state in following:
                if state not in before[i]:
                    before[i][state] = len(before[i])
                    reached.append((i, state))
        # One node for each chunk and state before it, pointing to the one after it.
        starts = np.cumsum([0] + [len(states) for states in before]).tolist()
        end = starts[-1]
        total, to = np.zeros(end + 1, dtype=np.int64), np.full(end + 1, end)
        for i, states in enumerate(before):
            for state, at in states.items():
                total[starts[i] + at], after = maps[row[i], state]
                if i not in last:
                    to[starts[i] + at] = starts[i + 1] + before[i + 1][after]
        # Each round doubles how many chunks a node's total spans.
        while (to != end).any():
            total, to = total + total[to], to[to]
        return total[np.array(starts)[heads[:-1]]]


LETTERS = "A-Za-zÀ-ɏ"


def word_pattern(table: PieceTable) -> re.Pattern:
    """Words as the encoder takes them, but cut between a letter and a mark that follows a letter in no piece.

    No merge reaches over such a place, and words without their marks repeat more often.
    """
    follows = {b for piece in table.ids for b in re.findall(f"(?<=[{LETTERS}])[^{LETTERS}]", piece)}
    marks = "".join(re.escape(mark) for mark in string.punctuation if mark not in follows)
    return re.compile(f"{SPACE}*[{LETTERS}]+(?=[{marks}])|{WORD.pattern}" if marks else WORD.pattern)


class Counter:
    """Counts tokens of texts, remembering the words it has seen."""

    def __init__(self, model: bytes):
        self.machine = Transducer(piece_table(model))
        self.words = word_pattern(piece_table(model))
        self.known: dict[str, int] = {}

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        if len(self.known) > MOST_WORDS:
            self.known = {}
        split = [self.words.findall(SPACE + t.decode().replace(" ", SPACE)) if t else [] for t in texts]
        new = list({word for words in split for word in words if word not in self.known})
        self.known.update(zip(new, self.machine.count(new).tolist(), strict=True))
        return np.array([sum(map(self.known.__getitem__, words)) for words in split], dtype=np.int64)


@lru_cache(maxsize=1)
def counter(model: bytes) -> Counter:
    """The counter of this Python process, which its tasks use one after the other."""
    return Counter(model)


def token_count(text: Column, model: bytes) -> Column:
    """Tokens of a text without begin and end ids; null and empty texts have none."""

    def start():
        count = counter(model)
        return lambda texts: pa.array(count(texts), pa.int64())

    return per_text(start, "bigint")(text)


def count_tokens(docs: DataFrame, model: bytes, most: int = 4096, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of each row: over_limit marks more than ``most`` tokens.

    Null texts count as empty. Other columns are left out.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(
        F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"), token_count(F.col(text_column), model).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > most)
