"""Encode and decode text exactly as a SentencePiece BPE model does, in linear time.

Every prefix of a text has one encoding, and its last piece alone tells how the
text goes on.  An automaton lists the pieces that end at each character; the
last piece is the one whose left neighbour, the last piece of the prefix before
it, stays apart from it when the two are merged by the model's rules.  The ids
are read off the table from the end backwards.

No piece reaches over the start of a run of blanks or over a character that no
piece holds, so texts are cut there and each distinct part is encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

BLANK = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
#: Parts that are remembered before starting afresh; bounds the memory of a task.
MAX_PARTS = 400_000


class PieceModel:
    """A SentencePiece BPE model with byte fallback and plain normalisation."""

    def __init__(self, path: str):
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        if proto.normalizer_spec.name != "identity" or proto.normalizer_spec.remove_extra_whitespaces or not proto.trainer_spec.byte_fallback:
            raise ValueError("only models with identity normalisation, kept blanks and byte fallback are supported")
        self._blank_first = proto.normalizer_spec.add_dummy_prefix
        self.pieces = [p.piece for p in proto.pieces]
        self._score = {p.piece: p.score for p in proto.pieces if p.type == _NORMAL}
        self._id = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self._byte = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        value = {i: bytes([b]) for b, i in self._byte.items()}
        self._bytes = [
            value.get(i) or {_CONTROL: b"", _UNKNOWN: " ⁇ ".encode()}.get(p.type, p.piece.replace(BLANK, " ").encode())
            for i, p in enumerate(proto.pieces)
        ]
        inner = {c for piece in self._id for c in piece}
        if any(BLANK in piece.lstrip(BLANK) for piece in self._id):
            raise ValueError("a piece holds a blank after another character")
        apart = "\n" if "\n" not in inner else ""
        self._parts = re.compile(rf"{BLANK}*[^{BLANK}{apart}]+|{BLANK}+" + (rf"|{apart}+" if apart else ""))
        self._automaton = ahocorasick.Automaton()
        for piece in self._id:
            if len(self.merged(piece)) == 1:
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._together: dict[tuple[str, str], bool] = {}
        self._known: dict[str, tuple[int, ...]] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces left after merging neighbours, best score first and then leftmost."""
        parts, score = list(text), self._score
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                s = score.get(parts[i] + parts[i + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        known = self._together.get((left, right))
        if known is None:
            if len(self._together) >= MAX_PARTS:
                self._together.clear()
            known = self._together[left, right] = self.merged(left + right) == [left, right]
        return known

    def _encode_part(self, part: str) -> tuple[int, ...]:
        last: list[str] = [""] * (len(part) + 1)
        for end, piece in self._automaton.iter(part):
            end += 1
            begin = end - len(piece)
            if not last[end] and (begin == 0 or self._stay_apart(last[begin] or part[begin - 1], piece)):
                last[end] = piece
        ids: list[int] = []
        end = len(part)
        while end:
            piece = last[end] or part[end - 1]
            known = self._id.get(piece)
            ids += [known] if known is not None else [self._byte[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return tuple(reversed(ids))

    def parts(self, text: str) -> list[str]:
        """The text cut where no piece can reach over."""
        if not text:
            return []
        return self._parts.findall((BLANK if self._blank_first else "") + text.replace(" ", BLANK))

    def encode_part(self, part: str) -> tuple[int, ...]:
        """The ids of one of the ``parts`` of a text."""
        ids = self._known.get(part)
        if ids is None:
            if len(self._known) >= MAX_PARTS:
                self._known.clear()
            ids = self._encode_part(part)
            if len(part) < 64:
                self._known[part] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without begin or end ids."""
        return [i for part in self.parts(text) for i in self.encode_part(part)]

    def decode_bytes(self, ids: list[int] | tuple[int, ...]) -> bytes:
        """The characters that ids stand for, with the blank that encoding puts first."""
        return b"".join([self._bytes[i] for i in ids])

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for."""
        return self.without_first_blank(self.decode_bytes(ids)).decode("utf-8", "replace")

    def without_first_blank(self, text: bytes) -> bytes:
        return text.removeprefix(b" ") if self._blank_first else text


@cache
def model(path: str) -> PieceModel:
    """The model of this process, kept between tasks with the parts it knows."""
    return PieceModel(path)


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every text; gives doc_id, n_tokens, ids_sha256 and decoded_sha256.

    The digests are of the ids in decimal, joined by commas, and of the decoded
    text in UTF-8.  A null text is empty.
    """
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model(path)
        decimal = [str(i).encode() for i in range(len(own.pieces))]
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                ids = own.encode(text or "")
                decoded = own.without_first_blank(own.decode_bytes(ids))
                rows.append((len(ids), sha256(b",".join([decimal[i] for i in ids])).hexdigest(), sha256(decoded).hexdigest()))
            kinds = [pa.int64(), pa.string(), pa.string()]
            found = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], names)

    kinds = [T.LongType(), T.StringType(), T.StringType()]
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, k) for n, k in zip(names[1:], kinds, strict=True))])
    return docs.select("doc_id", "text").mapInArrow(run, schema)
