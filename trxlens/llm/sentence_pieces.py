"""SentencePiece encoding and decoding with a Viterbi search that runs over a stream.

The best segmentation needs, at any point, only the paths that end within the
longest piece's length. Whenever all of those lead back through one boundary,
everything before it is settled and its ids are given out, so memory depends on
the vocabulary and not on the text. Pieces begin at spaces but never reach past
one into the next word, hence every word start is such a boundary; words that
come again take their ids from a table.
"""

from __future__ import annotations

import functools
import math
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from trxlens.llm.arrow_rows import score_texts

SPACE = "▁"
_STRETCH = re.compile(r" *[^ ]+| +")
_WORDS_KEPT = 1_000_000


class _WordTable(dict):
    """Ids by stretch of text from one word start to the next, filled on demand; long stretches are not kept."""

    def __init__(self, owner: PieceCodec):
        super().__init__()
        self.owner = owner

    def __missing__(self, text: str) -> bytes:
        found = self.owner.encode_stretch(text)
        if len(self) >= _WORDS_KEPT:
            self.clear()
        if len(text) <= 4 * self.owner.longest:
            self[text] = found
        return found


class PieceCodec:
    """Encodes by the most probable pieces, and decodes to the very same text.

    A byte-pair vocabulary orders pieces by how early they were merged, not by
    probability; the logarithm of that rank stands in for it. Characters that
    no piece covers become their UTF-8 bytes, which cost more than any piece.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.bytes = [b""] * size
        self.byte_ids, self.pieces = {}, {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.bytes[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.pieces[piece] = (i, -math.log(2 - model.get_score(i)))
                self.bytes[i] = piece.replace(SPACE, " ").encode()
        # Every beginning of a piece, so that a search stops where no piece goes on.
        self.beginnings = {p[:k]: None for p in self.pieces for k in range(1, len(p))} | self.pieces
        self.longest = max(map(len, self.pieces))
        self.byte_cost = -2 * math.log(size + 2)
        self.words = _WordTable(self)
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("the vocabulary has pieces that span words")

    def stream(self, characters: Iterable[str]) -> Iterator[list[int]]:
        """Ids of a stream of characters, given out as soon as they are settled."""
        window = ""  # the text since the last settled boundary
        score, back = [0.0], [(0, ())]
        open_: list[int] = []  # starts from which some piece may reach past the window
        known = self.beginnings
        for character in characters:
            # A space mark in the text itself is no space: only its bytes can tell.
            window += SPACE if character == " " else "\0" if character == SPACE else character
            end = len(window)
            open_.append(end - 1)
            best, way, going = -math.inf, None, []
            for start in open_:
                found = known.get(window[start:end], self)
                if found is not self:
                    going.append(start)
                    if found and score[start] + found[1] > best:
                        best, way = score[start] + found[1], (start, (found[0],))
            if window[-1] not in self.pieces:
                raw = tuple(self.byte_ids[b] for b in character.encode())
                if score[end - 1] + self.byte_cost * len(raw) > best:
                    best, way = score[end - 1] + self.byte_cost * len(raw), (end - 1, raw)
            open_ = going
            score.append(best)
            back.append(way)
            if end % (4 * self.longest) == 0:
                live = {*range(end - self.longest + 1, end + 1)}
                while len(live) > 1:  # follow the paths back until they meet
                    last = max(live)
                    live.remove(last)
                    live.add(back[last][0])
                meet = live.pop()
                if meet:
                    yield self._path(back, meet)
                    window = window[meet:]
                    score = score[meet:]
                    open_ = [s - meet for s in open_ if s >= meet]
                    back = [(0, ()), *((max(s - meet, 0), ids) for s, ids in back[meet + 1 :])]
        if window:
            yield self._path(back, len(window))

    @staticmethod
    def _path(back: list[tuple[int, tuple[int, ...]]], end: int) -> list[int]:
        found = []
        while end:
            end, ids = back[end]
            found.append(ids)
        return [i for ids in reversed(found) for i in ids]

    def encode_stretch(self, text: str) -> bytes:
        ids = array("I")
        for settled in self.stream(text):
            ids.extend(settled)
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 32-bit integers."""
        return b"".join(map(self.words.__getitem__, _STRETCH.findall(text)))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes.__getitem__, array("I", ids))).decode()


@functools.lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """The codec of this worker process, kept between tasks."""
    return PieceCodec(model_file)


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode every text of ``documents`` (``doc_id``, ``text``); a NULL text is empty.

    Returns ``doc_id, n_ids, ids_crc32`` (of the ids as little-endian 32-bit
    integers), ``n_chars`` of the decoded text, ``exact``: whether it equals the
    original, and the ``ids`` and the ``decoded`` text themselves.
    """

    def run(texts: list[str]) -> dict:
        own = codec(model_file)
        ids = [own.encode(t) for t in texts]
        decoded = list(map(own.decode, ids))
        sizes = [len(x) // 4 for x in ids]
        return {
            "n_ids": sizes, "ids_crc32": [zlib.crc32(x) for x in ids],
            "n_chars": [len(t) for t in decoded], "exact": [a == b for a, b in zip(texts, decoded)],
            "ids": pa.ListArray.from_arrays(np.cumsum([0, *sizes], dtype="i4"), np.frombuffer(b"".join(ids), "<i4")), "decoded": decoded,
        }

    columns = "n_ids long, ids_crc32 long, n_chars long, exact boolean, ids array<int>, decoded string"
    found = score_texts(documents, F.struct("doc_id"), run, columns)
    return found.select("row.*", "n_ids", "ids_crc32", "n_chars", "exact", "ids", "decoded")
