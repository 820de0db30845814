"""SentencePiece encoding and decoding of whole texts with a merge-type (BPE) model.

A merge-type model joins neighbouring symbols, best score first.  The result
is the one split of the text in which every two adjacent pieces, merged again
from single characters, come out as these two pieces.  It is found by
backtracking: an Aho-Corasick automaton lists the pieces that start at each
position, the longest that suits its left neighbour is taken, and a bit per
position remembers from where the text's end cannot be reached.

No piece of such a model holds a word start inside, so texts are encoded word
by word, and each worker remembers recent words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from veilframe.llm.frames import free_name
from veilframe.llm.word_cache import WordCache
from veilframe.llm.words import column, slices

SPACE = "▁"


class PieceModel:
    """Vocabulary of a merge-type SentencePiece model file that neither normalizes text nor drops spaces."""

    def __init__(self, path: str):
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        if library.normalize("ﬁ  A ") != f"{SPACE}ﬁ{SPACE}{SPACE}A{SPACE}":
            raise ValueError(f"{path} normalizes texts; only models that keep them as they are can be used")
        self.ids, self.scores, self.text = {}, {}, []
        self.bytes = [0] * 256
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes[value] = i
                self.text.append(bytes([value]))
            elif library.is_control(i) or library.is_unknown(i):
                self.text.append(b"" if library.is_control(i) else " ⁇ ".encode())
            else:
                self.ids[piece], self.scores[piece] = i, library.get_score(i)
                self.text.append(piece.replace(SPACE, " ").encode())
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError(f"{path} has pieces that go on after a space")
        letters = set().union(*self.ids)
        alone = "".join(re.escape(chr(c)) for c in range(32) if chr(c) not in letters)
        self.chunks = re.compile(f" *[^ {alone}]+| +|[{alone}]" if alone else " *[^ ]+| +")
        self.pairs: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merge(piece) == [piece]:
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.words = WordCache(lambda chunks: map(self.encode_chunk, chunks))

    def merge(self, text: str) -> list[str]:
        """Merge the characters of a short text, best score first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if score == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) > 500_000:
                self.pairs.clear()
            found = self.pairs[left, right] = self.merge(left + right) == [left, right]
        return found

    def split(self, text: str) -> list[str]:
        """Pieces of a text whose spaces are word-start marks."""
        if text in self.ids and self.automaton.exists(text):
            return [text]
        lengths: list[list[int]] = [[1] for _ in text]  # of the pieces that start here; a character always may stand alone
        for end, n in self.automaton.iter(text):
            if n > 1:
                lengths[end + 1 - n].append(n)
        reachable = bytearray(b"\1") * (len(text) + 1)
        pieces: list[str] = []
        at, choice = 0, len(lengths[0]) - 1
        choices: list[int] = []
        while at < len(text):
            while choice >= 0:
                piece = text[at : at + lengths[at][choice]]
                if reachable[at + len(piece)] and (not pieces or self.compatible(pieces[-1], piece)):
                    break
                choice -= 1
            if choice >= 0:
                pieces.append(piece)
                choices.append(choice)
                at += len(piece)
                choice = len(lengths[at]) - 1 if at < len(text) else 0
            else:
                reachable[at] = 0
                at -= len(pieces.pop())
                choice = choices.pop() - 1
        return pieces

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of a word with the spaces before it, as 32-bit integers."""
        ids: list[int] = []
        for piece in self.split(chunk.replace(" ", SPACE)):
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
        return np.array(ids, dtype=np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        chunks = [self.chunks.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        self.words.learn(chain.from_iterable(chunks))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, c)), dtype=np.int32) for c in chunks]

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids that a text encodes to: its pieces without the space put before the first word."""
        text = b"".join(map(self.text.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the piece ids of each whole text, without begin or end marks, as ``ids_col``.

    A null or empty text has no ids.  The model file must be readable by that
    path on every machine.  If ``ids_col`` is taken, underscores are appended.
    """
    ids_col = free_name(docs, ids_col)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            ids = [x for _, part in slices(column(batch, text_col)) for x in model.encode([t or "" for t in part.to_pylist()])]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, dtype=np.int32), *ids])))
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, ids_col])

    return docs.mapInArrow(encoded, T.StructType([*docs.schema.fields, T.StructField(ids_col, T.ArrayType(T.IntegerType()))]))


def decode_pieces(coded: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``coded`` with the text of each row's ids as ``text_col``; null or no ids give an empty text."""
    text_col = free_name(coded, text_col)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            ids = column(batch, ids_col)
            texts = [model.decode(x.values.to_numpy()) if x.is_valid else "" for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_col])

    return coded.mapInArrow(decoded, T.StructType([*coded.schema.fields, T.StructField(text_col, T.StringType())]))
