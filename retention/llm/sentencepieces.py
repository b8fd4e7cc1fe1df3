"""SentencePiece encoding that keeps each piece's place in the source text."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.wordcache import WordIds

#: Stands for a space in pieces.
SPACE = "▁"


class Encoder:
    """Ids of texts and the source bytes that each piece covers.

    The model's normalizer replaces the longest prefix that its compiled
    character map knows, again and again, and records where each character came
    from; pieces are projected to source bytes through that record.  Where the
    map is empty, normalizing only marks spaces, and lengths alone tell the
    alignment; as no piece then goes on after a word's end, words are encoded
    once and remembered.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.model = SentencePieceProcessor(model_proto=model)
        parsed = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, trainer = parsed.normalizer_spec, parsed.trainer_spec
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.by_word = (not rules.precompiled_charsmap and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
                        and trainer.model_type == trainer.BPE and trainer.byte_fallback
                        and not trainer.treat_whitespace_as_suffix
                        and not any(SPACE in p.lstrip(SPACE) for p in pieces)
                        and not any(p.type == p.USER_DEFINED for p in parsed.pieces))
        self.lengths = np.array([1 if self.model.is_byte(i) else len(p.replace(SPACE, " ").encode())
                                 for i, p in enumerate(pieces)])
        self.words = WordIds(lambda text: self._whole(text[1:]), np.array([p.startswith(SPACE) for p in pieces]))

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), np.int32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the library gives them."""
        simple = [self.by_word and text != "" and SPACE not in text and "" not in text.split(" ", 1)
                  and "  " not in text and text[-1] != " " for text in texts]
        ids = self.words.of([text.split(" ") if s else [] for text, s in zip(texts, simple)])
        return [np.frombuffer(x, np.int32) if s else self._whole(text) for text, s, x in zip(texts, simple, ids)]

    def ends(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Where each piece ends in the text's UTF-8 bytes; each starts where
        the one before ends."""
        if self.by_word and SPACE not in text:
            return np.maximum(np.cumsum(self.lengths[ids]) - 1, 0)  # the space put before the text has no source
        normal, source = self.model.normalize(text, with_offsets=True)
        # Bytes of the source before each of its characters, and the source
        # character of each byte of the normalized text.
        before = np.append(0, np.cumsum([len(c.encode()) for c in text]))
        sizes = [len(c.encode()) for c in normal]
        origin = np.append(np.repeat(np.array(source[:len(normal)], np.int64), sizes), len(text))
        marks = np.array([1 if self.model.is_byte(int(i)) else len(self.model.id_to_piece(int(i)).encode()) for i in ids], np.int64)
        return before[origin[np.minimum(np.cumsum(marks), len(origin) - 1)]]


@functools.lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(model)


def encode_documents(documents: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text without begin or end ids, and decode the ids.

    ``model`` is a SentencePiece model file's content.  Returns ``doc_id``,
    ``ids``, ``ends`` (the byte of the source text at which each piece ends)
    and ``decoded``.  A null text is an empty one and has no ids.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):  # ids take more room than their text
                part = batch.slice(low, 500)
                texts = part.column(1).to_pylist()
                ids = encoder.encode(texts)
                offsets = pa.array(np.append(0, np.cumsum([len(x) for x in ids])), pa.int32())
                ends = [encoder.ends(text, x) for text, x in zip(texts, ids)]
                decoded = [encoder.model.decode(x.tolist()) if len(x) else "" for x in ids]
                yield pa.record_batch([
                    part.column(0), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ends), pa.int32())), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "ends", "decoded"])

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit(""))).mapInArrow(
        encode, "doc_id long, ids array<int>, ends array<int>, decoded string")
