"""BPE encoding and decoding of a corpus, accelerated by a lexicon of frequent words.

Word frequencies are counted in Spark. The most frequent words are encoded once and compiled, with
their token ids, into a transducer that is written to shared storage and memory-mapped by every
worker. All other words are encoded on the fly, so the lexicon affects speed but never the ids.
"""

import uuid
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aislecast.llm import arrays
from aislecast.llm.counting import Itemizer, count_items, most_frequent
from aislecast.llm.frames import (
    Columns,
    map_batches,
    map_texts,
    slice_batches,
    select_texts,
)
from aislecast.llm.lexicon import Lexicon
from aislecast.llm.vocabulary import Vocabulary, gather_token_ids
from aislecast.llm.words import is_white_space
from aislecast.storage import cached, new_work_folder, write_bytes

_MAX_LEXICON_WORD_BYTES = 48
_SLICE_BYTES = 4 << 20
_DECODED_SCHEMA = "doc_id long, token_ids binary, text string"


@dataclass(frozen=True)
class BpeCodec:
    """A BPE codec backed by tokenizer and lexicon files that Spark distributes to each executor.

    ``token_ids`` is a binary column of little-endian unsigned 32-bit integers, ready to be
    appended to a training file.
    """

    tokenizer_file: str
    lexicon_file: str

    @classmethod
    def compile(
        cls, docs: DataFrame, tokenizer_path: str, max_lexicon_words: int = 1 << 17
    ) -> "BpeCodec":
        """Build a codec from a ``tokenizers`` JSON file and up to ``max_lexicon_words`` top words."""
        tokenizer_json = Path(tokenizer_path).read_bytes()
        vocabulary = Vocabulary(tokenizer_json.decode())
        counts_df = count_items(select_texts(docs), Itemizer(cut_words, "binary"))
        candidates_df = counts_df.filter(
            f"length(item) <= {_MAX_LEXICON_WORD_BYTES} AND count > 1"
        )
        with cached(candidates_df):
            words = (
                most_frequent(candidates_df, max_lexicon_words)
                .toArrow()["item"]
                .combine_chunks()
            )
        ids = arrays.to_lists(
            *gather_token_ids(
                *vocabulary.encode(words), len(words), np.arange(len(words))
            )
        )
        lexicon = Lexicon.compile(dict(zip(words.to_pylist(), ids.to_pylist())))
        spark = docs.sparkSession
        return cls(
            _distribute_file(spark, tokenizer_json),
            _distribute_file(spark, lexicon.to_bytes()),
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` and ``token_ids`` per row, keeping duplicates and null ids.

        Texts are never truncated or padded, and no special tokens are added; a special token that
        appears literally in a text is encoded to its id. Empty or null text yields no tokens.
        """
        schema = "doc_id long, n_tokens long, token_ids binary"
        return map_texts(select_texts(docs), self._encode, schema, _SLICE_BYTES)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``token_ids`` and the decoded ``text`` (empty for null token ids).

        If the tokenizer has no decoder, the raw tokens are joined with spaces.
        """
        return map_batches(
            encoded_df.select(col("doc_id").cast("long"), "token_ids"),
            lambda batches: map(self._decode, slice_batches(batches, "token_ids")),
            _DECODED_SCHEMA,
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run ``encode`` and then ``decode``, using one Python worker per task instead of two."""

        def encode_and_decode(batch: pa.RecordBatch) -> Columns:
            doc_ids, _, token_ids = self._encode(batch)
            return self._decode(
                pa.record_batch({"doc_id": doc_ids, "token_ids": token_ids})
            )

        return map_texts(
            select_texts(docs), encode_and_decode, _DECODED_SCHEMA, _SLICE_BYTES
        )

    def _encode(self, batch: pa.RecordBatch) -> Columns:
        words, word_offsets = cut_words(batch["text"])
        dict_array = words.dictionary_encode()
        lexicon = Lexicon.open(SparkFiles.get(self.lexicon_file))
        in_lexicon, word_indices, ids = lexicon.look_up(dict_array.dictionary)
        misses = np.flatnonzero(~in_lexicon)
        miss_indices, miss_ids = _load_vocabulary(self.tokenizer_file).encode(
            dict_array.dictionary.take(misses)
        )
        word_indices = np.append(word_indices, misses[miss_indices])
        ids = np.append(ids, miss_ids)
        ids, offsets = gather_token_ids(
            word_indices, ids, len(in_lexicon), dict_array.indices.to_numpy()
        )
        offsets = offsets[word_offsets]
        return batch["doc_id"], np.diff(offsets), arrays.to_binary(ids, offsets)

    def _decode(self, batch: pa.RecordBatch) -> Columns:
        ids, offsets = arrays.from_binary(batch["token_ids"].fill_null(b""), "<u4")
        texts = _load_vocabulary(self.tokenizer_file).decode(ids, offsets)
        return batch["doc_id"], batch["token_ids"], texts


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words that keep their leading whitespace, so each encodes independently.

    Texts are never split after a character that may be non-ASCII whitespace. In UTF-8, such
    characters start with 0xC2, or with 0xE1 to 0xE3.
    """
    data, text_offsets = arrays.from_binary(texts)
    is_space = is_white_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return arrays.to_binary(data, offsets), np.searchsorted(offsets, text_offsets)


def _distribute_file(spark: SparkSession, content: bytes) -> str:
    """Write a file to shared storage so that all executors, even those added later, can fetch it."""
    file_name = uuid.uuid4().hex
    spark.sparkContext.addFile(
        write_bytes(spark, f"{new_work_folder(spark, 'bpe')}/{file_name}", content)
    )
    return file_name


@lru_cache(maxsize=1)
def _load_vocabulary(tokenizer_file: str) -> Vocabulary:
    return Vocabulary(Path(SparkFiles.get(tokenizer_file)).read_text(encoding="utf-8"))
