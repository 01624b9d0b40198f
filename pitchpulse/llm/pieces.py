"""SentencePiece encoding by one Viterbi pass over a trie of words, and decoding."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchpulse.llm.words import kept, slices

MARK = "▁"  # stands for a space
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, BYTE = 1, 2, 6
# Encoded words, and pairs of pieces, that a worker process remembers.
REMEMBERED, REMEMBERED_PAIRS = 150_000, 300_000
LONGEST = 64  # characters of a remembered word


class PieceModel:
    """A SentencePiece vocabulary of kind unigram or BPE, with an identity normaliser."""

    def __init__(self, path: str) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        norm = proto.normalizer_spec
        self.kind = proto.trainer_spec.model_type
        if self.kind not in (UNIGRAM, BPE) or norm.precompiled_charsmap or \
                norm.remove_extra_whitespaces or not norm.escape_whitespaces:
            raise ValueError(f"{path}: only unigram and BPE models that keep texts unchanged")
        self.leading_mark = norm.add_dummy_prefix
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.names = {p: p for p in self.ids}  # so that pairs share their strings
        self.bytes = [i for i, p in enumerate(proto.pieces) if p.type == BYTE]
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError(f"{path}: pieces may hold a space at their start only")
        self.longest = max(map(len, self.ids))
        self.worst = min(self.scores.values()) - 10
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.output = [b"" if p.type not in (NORMAL, UNKNOWN) else
                       p.piece.replace(MARK, " ").encode() for p in proto.pieces]
        for value, i in enumerate(self.bytes):
            self.output[i] = bytes([value])
        # No piece joins a character outside this set with another one.
        joined = "".join(sorted(set("".join(p for p in self.ids if len(p) > 1)) - {MARK}))
        self.words = re.compile(f"{MARK}*[{re.escape(joined)}]+|{MARK}+|[^{MARK}]", re.S)

    def marked_words(self, text: str) -> list[str]:
        """The parts of a text that are encoded independently of each other."""
        if not text:
            return []
        return self.words.findall((MARK if self.leading_mark else "") + text.replace(" ", MARK))

    def merged(self, text: str) -> list[str]:
        """A text by the BPE rule itself: join the best pair, the first among equals.

        A heap holds the pairs, so long runs of spaces take time in proportion.
        """
        parts: list[str | None] = list(text)
        end = len(parts)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        pairs: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < end:
                piece = parts[i] + parts[after[i]]
                if piece in self.scores:
                    heappush(pairs, (-self.scores[piece], i, self.names[piece]))

        for i in range(end - 1):
            offer(i)
        while pairs:
            _, i, piece = heappop(pairs)
            gone = after[i]
            if parts[i] is None or gone >= end or parts[i] + parts[gone] != piece:
                continue  # one of the two has been joined with another piece
            parts[i], parts[gone], after[i] = piece, None, after[gone]
            if after[i] < end:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p is not None]

    def stays(self, left: str, right: str) -> bool:
        """Whether BPE leaves two neighbouring pieces as they are."""
        pair = [left, right] if left else [right]
        known = self.merged(left + right) == pair
        self.pairs[self.names.get(left, left), self.names.get(right, right)] = known
        return known

    def last_piece(self, word: str, end: int, last: list[str]) -> str:
        """BPE: the piece that ends at ``end``, given those that end before it.

        BPE keeps a row of pieces exactly if it keeps each neighbouring pair, and
        only one last piece fits every prefix of a word.
        """
        scores, pairs = self.scores, self.pairs
        for start in range(max(0, end - self.longest), end):
            piece = word[start:end]
            if piece in scores or start == end - 1:
                keeps = pairs.get((last[start], piece))
                if keeps or keeps is None and self.stays(last[start], piece):
                    return piece
        raise ValueError(f"no way to split {word!r}")

    def best_way(self, word: str, end: int, ways: list[tuple[float, str]]) -> tuple[float, str]:
        """Unigram: the highest sum of scores up to ``end``, and its last piece."""
        return max((ways[start][0] + self.scores.get(word[start:end], self.worst), word[start:end])
                   for start in range(max(0, end - self.longest), end)
                   if word[start:end] in self.scores or start == end - 1)

    def encode_words(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Ids of distinct marked words.

        Sorted words walk a trie depth first: what is known of the prefix that
        a word shares with the one before it is used again.
        """
        before, last, ways = "", [""], [(0.0, "")]
        for word in sorted(words):
            if self.kind == BPE and word.startswith(MARK * 2):
                # Runs of spaces have equal scores, where only the order of merges decides.
                yield word, self.piece_ids(self.merged(word))
                continue
            shared = len(commonprefix((before, word)))
            del last[shared + 1:], ways[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                if self.kind == UNIGRAM:
                    ways.append(self.best_way(word, end, ways))
                last.append(self.last_piece(word, end, last) if self.kind == BPE else ways[end][1])
            pieces, end = [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            yield word, self.piece_ids(reversed(pieces))
            before = word

    def encode_texts(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text as 32-bit integers, by way of its distinct words."""
        words = [self.marked_words(t) if t else [] for t in texts]
        if len(self.pairs) > REMEMBERED_PAIRS:
            self.pairs.clear()
        known = self.known
        found = [list(map(known.get, w)) for w in words]
        gaps = [[i for i, ids in enumerate(f) if ids is None] for f in found]
        new = {w: array("i", ids).tobytes() for w, ids in self.encode_words(
            list({w[i] for w, gap in zip(words, gaps) for i in gap}))}
        for w, f, gap in zip(words, found, gaps):
            for i in gap:
                f[i] = new[w[i]]
        # The first words met hold the frequent ones; later ones are not kept.
        if len(known) < REMEMBERED:
            known.update((w, ids) for w, ids in new.items() if len(w) <= LONGEST)
        return [b"".join(f) for f in found]

    def piece_ids(self, pieces) -> list[int]:
        """Ids of pieces; characters without a piece become their UTF-8 bytes' pieces."""
        ids = []
        for piece in pieces:
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.bytes:
                ids += [self.bytes[b] for b in piece.encode()]
            else:
                ids.append(self.unknown)
        return ids

    def decode(self, ids) -> str:
        """The text of a list of ids; broken UTF-8 gives replacement characters."""
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.leading_mark and text.startswith(" ") else text


def _model(path: str) -> PieceModel:
    return kept(("pieces", path), lambda: PieceModel(path))


def _encoded(path: str, position: int, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(path)
        for batch in slices(batches, name, 2 << 20):
            ids = model.encode_texts(batch.column(position).to_pylist())
            ends = np.cumsum([0] + [len(x) // 4 for x in ids]).astype(np.int32)
            lists = pa.ListArray.from_arrays(
                pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists],
                                             [*batch.schema.names, "token_ids"])
    return run


def encode_pieces(documents: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """``documents`` with ``token_ids``, the ids that the model gives each whole text.

    ``model_file`` is a SentencePiece model readable on every executor.  No
    begin or end ids are added.  A null or empty text has no ids.  Rows keep
    their other columns; an existing ``token_ids`` is replaced.  Each distinct
    word is encoded once by a worker process, which remembers a bounded number.
    """
    rows = documents.drop("token_ids")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    position = rows.columns.index(text_col)
    return rows.mapInArrow(_encoded(model_file, position, text_col),
                           f"{schema}, token_ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """``encoded`` with ``text_col`` set to the text of ``token_ids``; null gives null."""
    @F.pandas_udf("string")
    def decoded(ids):
        model = _model(model_file)
        return ids.map(lambda x: model.decode(x.tolist()), na_action="ignore")
    return encoded.withColumn(text_col, decoded("token_ids"))
