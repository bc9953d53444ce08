"""SentencePiece BPE encoding and decoding by a table of last tokens.

Encoding keeps, for every prefix of a text, the last token of that prefix's
encoding. There is exactly one: of the tokens that end at a position, the one
that may follow the last token of the text before it. An automaton finds the
tokens that end at each position, and whether two tokens may stand side by
side is settled by undoing the merges that made them. The ids are then
read backwards from the end of the text.

Covers models with byte fallback, identity normalisation and a leading space,
which the constructor checks.
"""

from __future__ import annotations

import codecs
import hashlib
import math
import os
import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from wellspark.llm.common import map_text, read_table

SPACE = "▁"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_MOST_CACHED = 300_000

codecs.register_error("wellspark-each-byte", lambda e: ("�", e.start + 1))


class PieceCodec:
    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids = [0] * 256
        self.surfaces: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.surfaces.append(bytes([int(piece[3:5], 16)]))
            elif model.is_unknown(i):
                self.surfaces.append(" ⁇ ".encode())
            elif model.is_control(i):
                self.surfaces.append(b"")
            else:
                self.ids[piece] = i
                self.scores[piece] = model.get_score(i)
                self.surfaces.append(piece.replace(SPACE, " ").encode())
        if not any(self.byte_ids) or model.normalize(" Å ") != f"{SPACE * 2}Å{SPACE}":
            raise ValueError("the model needs byte fallback, identity normalisation and a leading space")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # Units between which no token reaches: words with the spaces before them, and what follows a word.
        reaching = re.compile(rf".{SPACE}|[{_LETTERS}][^\w{SPACE}]|\n")
        free = not any(reaching.search(piece.lstrip(SPACE)) for piece in self.ids if len(piece) > 1)
        units = rf"{SPACE}*[{_LETTERS}]+(?!\w)|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"
        self.unit = re.compile(units if free else r"(?s).+")
        self.splits: dict[str, tuple[str, str] | None] = {}
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.units: dict[str, tuple[int, ...]] = {}

    def split(self, token: str) -> tuple[str, str] | None:
        """The two parts whose merge makes ``token``; None if merging its characters never gives it."""
        if token not in self.splits:
            parts, last = list(token), None
            while len(parts) > 1:
                scores = [self.scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
                at = scores.index(max(scores))  # the best-scored neighbours merge first, leftmost on ties
                if scores[at] == -math.inf:
                    last = None
                    break
                last = (parts[at], parts[at + 1])
                parts[at : at + 2] = ["".join(last)]
            self.splits[token] = last
        return self.splits[token]

    def may_follow(self, before: str, token: str) -> bool:
        """Whether ``token`` stays a token of its own after ``before`` (empty: at the start).

        The merges that made both are undone, latest first. A merge across
        the border must never have been due before the merge that was undone.
        """
        if not before:
            return len(token) == 1 or self.split(token) is not None
        if len(token) > 1 and self.split(token) is None:
            return False
        due, on_tie = -math.inf, True
        while True:
            across = self.scores.get(before + token)
            if across is not None and (across > due or across == due and on_tie):
                return False
            left = self.scores[before] if len(before) > 1 else math.inf
            right = self.scores[token] if len(token) > 1 else math.inf
            if left == right == math.inf:
                return True
            if right <= left:  # of equal scores the left one merged first
                due, on_tie, token = right, True, self.split(token)[0]
            else:
                due, on_tie, before = left, False, self.split(before)[1]

    def last_tokens(self, text: str) -> list[str]:
        """The last token of the encoding of each prefix; the first entry stands for the empty prefix."""
        last: list[str] = [""]
        neighbours = self.neighbours
        for end, piece in self.automaton.iter(text):  # of one end, the longest token first
            if len(last) > end + 1:
                continue
            while len(last) <= end:  # no token ends here but the character itself
                last.append(text[len(last) - 1])
            pair = (last[end + 1 - len(piece)], piece)
            fits = neighbours.get(pair)
            if fits is None:
                fits = self.may_follow(*pair)
                if len(neighbours) < _MOST_CACHED:
                    neighbours[pair] = fits
            if fits:
                last.append(piece)
        while len(last) <= len(text):
            last.append(text[len(last) - 1])
        return last

    def encode_unit(self, text: str) -> tuple[int, ...]:
        last, at, ids = self.last_tokens(text), len(text), []
        while at:
            token = last[at]
            known = self.ids.get(token)
            ids.extend([known] if known is not None else [self.byte_ids[b] for b in reversed(token.encode())])
            at -= len(token)
        return tuple(reversed(ids))

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        ids: list[int] = []
        units = self.units
        for unit in self.unit.findall(SPACE + text.replace(" ", SPACE)):
            found = units.get(unit)
            if found is None:
                found = self.encode_unit(unit)
                if len(unit) < 100 and len(units) < _MOST_CACHED:
                    units[unit] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        text = b"".join([self.surfaces[i] for i in ids])
        return text.removeprefix(b" ").decode("utf-8", "wellspark-each-byte")


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def encode_texts(docs: DataFrame, model_file: str, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` and the token ids of each whole text; a NULL text has none."""
    make = lambda: lambda texts: [[codec(model_file).encode((t or b"").decode()) for t in texts.to_pylist()]]
    return map_text(docs, text, keep, "ids array<int>", make)


def encoding_digests(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of tokens and checksums of its ids and of the text decoded from them."""

    def make():
        own = codec(model_file)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()

        def run(texts: pa.Array) -> list:
            rows = []
            for i in range(len(texts)):
                ids = own.encode((texts[i].as_py() or b"").decode())
                rows.append((len(ids), digest(",".join(map(str, ids))), digest(own.decode(ids))))
            return list(zip(*rows)) or [[]] * 3

        return run

    return map_text(docs, text, [key], "n_tokens long, ids_sha256 string, decoded_sha256 string", make)


def piece_encoding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and checksums of every document's encoding and of its way back."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoding_digests(read_table(spark, folder, "documents"), model_file)
