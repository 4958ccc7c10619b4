"""SentencePiece encoding and decoding for DataFrames.

The SentencePiece library is only used to load the model and normalise text, which replaces spaces with the marker
``▁``. Each task splits its texts into words, segments the distinct uncached words in one ``PieceLattice``
batch, and reads the rest from its cache. No shuffle is required, and the model is serialised with the tasks.

Unigram and BPE models are supported if no piece crosses a word boundary and they have no user-defined symbols.
"""

import os
import re
from array import array
from collections.abc import Collection, Iterator, Sequence
from itertools import groupby, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, size
from sentencepiece import SentencePieceProcessor

from roadwatch.llm.piece_lattice import PieceLattice
from roadwatch.llm.texts import chunk_slices, configure_arrow_batch_size, text_bytes

MARK = "\u2581"

# Per-task word cache limit. When exceeded, the newest entries are evicted down to two thirds of the limit,
# because frequent words tend to be cached first.
_REMEMBERED_WORDS = 300_000

_ID_BYTES = array("i").itemsize


def read_model(
    name: str = "piece_bpe_32k.model", model_dir: str | None = None
) -> bytes:
    """Read a model file as bytes. ``model_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(model_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the original text).

    Null and empty texts have no tokens. Decoding is exact unless the model's normalisation is lossy. A literal
    ``▁`` in the input is never preserved and decodes to a space.
    """
    configure_arrow_batch_size(docs.sparkSession)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model)
        for batch in batches:
            for row_slice in chunk_slices(batch):
                texts = [
                    text.decode(errors="replace")
                    for text in batch[row_slice].to_pylist()
                ]
                ids = codec.encode(texts)
                is_lossless = [
                    text == decoded
                    for text, decoded in zip(texts, codec.decode(ids), strict=True)
                ]
                yield pa.StructArray.from_arrays(
                    [ids, pa.array(is_lossless)], ["token_ids", "round_trip"]
                )

    encoded = arrow_udf(encode_batches, "token_ids array<int>, round_trip boolean")(
        text_bytes()
    )
    ids = encoded["token_ids"]
    round_trip = encoded["round_trip"]
    return docs.withColumns(
        {"token_ids": ids, "n_tokens": size(ids).cast("long"), "round_trip": round_trip}
    )


def decode_ids(df: DataFrame, model: bytes, ids: str = "token_ids") -> DataFrame:
    """Decode the ``ids`` column into a new ``decoded`` column. A null array decodes to an empty string.

    Control ids produce no text. Null and out-of-range ids decode as the unknown piece, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model)
        for batch in batches:
            yield pa.array(codec.decode(batch), pa.string())

    ids_or_empty = coalesce(col(ids).cast("array<int>"), F.array().cast("array<int>"))
    return df.withColumn("decoded", arrow_udf(decode_batches, "string")(ids_or_empty))


class PieceCodec:
    """Per-task SentencePiece encoder and decoder."""

    def __init__(self, model: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        self._unknown = self._model.unk_id()
        self._packed_ids: dict[str, bytes] = {}
        self._byte_ids: dict[int, int] = {}
        self._words: dict[str, bytes] = {}
        scores, surfaces = {}, []
        for piece_id, piece in enumerate(
            self._model.id_to_piece(list(range(self._model.piece_size())))
        ):
            if self._model.is_byte(piece_id):
                self._byte_ids[byte := int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([byte]))
            elif piece_id == self._unknown or self._model.is_control(piece_id):
                surfaces.append(self._model.decode([piece_id]).encode())
            else:
                scores[piece] = self._model.get_score(piece_id)
                self._packed_ids[piece] = array("i", [piece_id]).tobytes()
                surfaces.append(piece.replace(MARK, " ").encode())
        if any(MARK in piece.lstrip(MARK) for piece in scores):
            raise ValueError("the model has pieces that span words")
        self._surfaces = pa.array(surfaces)
        # BPE models score their pieces by rank, unigram models by log probability.
        self._lattice = PieceLattice(
            scores, merges=all(score.is_integer() for score in scores.values())
        )
        self._added_space = b" " if self._model.normalize("a").startswith(MARK) else b""
        self._split = _word_pattern(scores, has_bytes=bool(self._byte_ids)).findall

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        words_per_text = [self._split(self._model.normalize(text)) for text in texts]
        if len(self._words) > _REMEMBERED_WORDS:
            self._words = dict(islice(self._words.items(), _REMEMBERED_WORDS * 2 // 3))
        get_packed_id = self._packed_ids.__getitem__
        for word, pieces in self._lattice.segment(
            set().union(*words_per_text).difference(self._words)
        ):
            try:
                self._words[word] = b"".join(map(get_packed_id, pieces))
            except KeyError:
                self._words[word] = b"".join(self._with_unknown_characters(pieces))
        packed = [
            b"".join(map(self._words.__getitem__, words)) for words in words_per_text
        ]
        offsets = np.cumsum([0, *map(len, packed)]) // _ID_BYTES
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self._unknown
        )
        offsets = ids.offsets.to_numpy()
        surfaces = pa.ListArray.from_arrays(
            offsets - offsets[0], self._surfaces.take(flat_ids)
        )
        joined = pc.binary_join(surfaces, b"").to_pylist()
        return [
            text.removeprefix(self._added_space).decode(errors="replace")
            for text in joined
        ]

    def _with_unknown_characters(self, pieces: list[str]) -> Iterator[bytes]:
        """Yield the packed ids of a word that contains out-of-vocabulary characters.

        Uses byte fallback if the model supports it. Otherwise, each run of such characters maps to one unknown id.
        """
        for is_known, run in groupby(pieces, self._packed_ids.__contains__):
            if is_known:
                yield from map(self._packed_ids.get, run)
            elif self._byte_ids:
                yield array(
                    "i", map(self._byte_ids.get, "".join(run).encode())
                ).tobytes()
            else:
                yield array("i", [self._unknown]).tobytes()


def _word_pattern(pieces: Collection[str], has_bytes: bool) -> re.Pattern:
    """Build the pre-tokenization regex, which splits text before whitespace markers.

    To reduce the number of distinct words, it also splits at line breaks and punctuation that no piece spans.
    """
    vocab_text = " ".join(pieces)
    line_breaks = "\n" if has_bytes and "\n" not in vocab_text else ""
    punctuation = "".join(
        char
        for char in ".,;:!?"
        if char in pieces and not re.search(f"[a-z][{char}]", vocab_text)
    )
    before_punctuation = rf"\w++(?<=[a-z])(?=[{punctuation}])|" if punctuation else ""
    return re.compile(
        f"{MARK}*+(?:{before_punctuation}[^{MARK}{line_breaks}]+)|{MARK}+|\n"
    )
