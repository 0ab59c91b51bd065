"""Byte-pair encoding and decoding with a segment tree over pair ranks.

A text is cut into pieces (words, numbers, punctuation, white space) and each
piece is merged on its own. The leaves of a segment tree hold the merge rank of
every adjacent pair of a piece, so the root is always the leftmost pair of
the lowest rank. A merge changes three leaves, each updated on its way to the
root in logarithmic time; the piece is done when no pair can be merged. Pieces
of similar length are merged side by side, one row of a numpy table each.
Frequent pieces are remembered up to a fixed number, after which the memory
starts afresh, so it does not grow with the corpus.

Defined results for odd rows: a null or empty text has no tokens and decodes
to the empty text. Repeated rows are encoded alike, an empty table gives an
empty result, and columns other than ``text`` are kept unchanged (``token_ids``
and ``decoded`` are replaced if they exist).
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from basketry.llm.corpus import by_size, read_table, text_values

# The split of byte-level BPE; white space is Unicode's White_Space property.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
REMEMBERED = 300_000
# Places in the tables of pieces that are merged side by side.
TABLE = 1 << 16
NO_PAIR = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files.

    Visible Latin-1 characters stand for themselves; the other bytes get the
    letters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizer:
    """A byte-level BPE vocabulary read from the text of a tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for word, i in vocab.items():
            self.tokens[i] = bytes(letters[x] for x in word)
        for word, i in self.special.items():
            self.tokens[i] = word.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.byte_ids[b] = vocab[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") \
            if self.special else None
        self.byte_ranks = np.full((256, 256), NO_PAIR)
        for a in range(256):
            left = np.full(256, self.byte_ids[a])
            self.byte_ranks[a] = self._ranks(left, self.byte_ids, np.zeros(256, np.int64), 1)
        self.words: dict[str, bytes] = {}
        self.pieces = self._special_pieces()

    def _special_pieces(self) -> dict[str, bytes]:
        return {word: np.int32(i).tobytes() for word, i in self.special.items()}

    def _ranks(self, left: np.ndarray, right: np.ndarray, leaf: np.ndarray, width: int) -> np.ndarray:
        """Leaf values: rank and place of each pair in one number; no token is -1."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        found = (self.pairs[at] == wanted) & (left >= 0) & (right >= 0)
        return np.where(found, self.order[at] * width + leaf, NO_PAIR)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """The token ids (int32, packed) of pieces of at most ``width`` bytes, a power of two.

        Each piece has a row in ``token``, ``after`` and ``before`` (its tokens
        as a linked list) and one in ``tree``; places in these tables are
        numbered through all rows.
        """
        n, leaves = len(pieces), np.arange(width)
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        # One column more than leaves: the place after the last token.
        token = np.full((n, width + 1), -1)
        used = leaves < sizes[:, None]
        token[:, :-1][used] = self.byte_ids[data]
        tree = np.full((n, 2 * width), NO_PAIR)
        paired = leaves < sizes[:, None] - 1
        first = np.append(self.byte_ranks[data[:-1], data[1:]], NO_PAIR)[paired[used]]
        tree[:, width:][paired] = np.where(first < NO_PAIR, first * width + np.nonzero(paired)[1], NO_PAIR)
        level = width // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2
        after = np.tile(np.minimum(np.arange(1, width + 2), width), n)
        before = np.tile(np.arange(-1, width), n)
        token, tree = token.ravel(), tree.ravel()
        rows = np.arange(n)
        while len(rows := rows[tree[rows * 2 * width + 1] < NO_PAIR]):
            line, top = rows * (width + 1), rows * 2 * width
            rank, at = np.divmod(tree[top + 1], width)
            gone = after[line + at]
            following, previous = after[line + gone], before[line + at]
            token[line + at] = merged = self.merged[rank]
            token[line + gone] = -1
            after[line + at], before[line + following] = following, at
            tree[top + width + gone] = NO_PAIR
            tree[top + width + at] = self._ranks(merged, token[line + following], at, width)
            has = np.flatnonzero(previous >= 0)
            p = previous[has]
            tree[top[has] + width + p] = self._ranks(token[line[has] + p], merged[has], p, width)
            changed = [gone + width, at + width, np.where(previous >= 0, previous, at) + width]
            for _ in range(width.bit_length() - 1):
                changed = [node >> 1 for node in changed]
                for node in changed:
                    child = top + 2 * node
                    tree[top + node] = np.minimum(tree[child], tree[child + 1])
        kept = token.reshape(n, -1) >= 0
        ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
        packed = token[kept.ravel()].astype(np.int32).tobytes()
        return [packed[a:b] for a, b in zip([0, *ends[:-1]], ends)]

    def _learn(self, pieces: list[str]) -> None:
        """Merge pieces that are not remembered, those of similar length together."""
        raw = list(map(str.encode, pieces))
        widths = np.maximum(2, 2 ** np.ceil(np.log2(np.fromiter(map(len, raw), np.int64, len(raw)))).astype(np.int64))
        for width in np.unique(widths).tolist():
            group = np.flatnonzero(widths == width).tolist()
            step = max(1, TABLE // width)
            for i in range(0, len(group), step):
                part = group[i:i + step]
                self.pieces.update(zip([pieces[j] for j in part], self._merge([raw[j] for j in part], width)))

    def _remember(self, words: set[str]) -> None:
        """Tokens of new words: what stands between two spaces, with the space before it."""
        if len(self.words) + len(words) > REMEMBERED:
            self.words, self.pieces = {}, self._special_pieces()
        split = {word: PIECES.findall(" " + word) for word in words}
        self._learn(list(set().union(*split.values()).difference(self.pieces)))
        self.words.update((word, b"".join(map(self.pieces.__getitem__, pieces))) for word, pieces in split.items())

    def _exact(self, text: str) -> list[str]:
        """The pieces of a text in which words can't be told by single spaces, or that names special tokens."""
        parts = self.marks.split(text) if self.marks else [text]
        return [p for part in parts for p in ([part] if part in self.special else PIECES.findall(part))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        # Most texts have single spaces only, each before a word. Behind the
        # first word they need one look into memory for each word.
        split = [text.split(" ") for text in texts]
        words = set().union(*split)
        odd = {w for w in words.difference(self.words) if not w or w[0].isspace() or w[-1].isspace()}
        if new := words.difference(self.words) - odd:
            self._remember(new if len(self.words) + len(new) <= REMEMBERED else words - odd)
        plain = [odd.isdisjoint(parts) and not any(word in text for word in self.special)
                 for text, parts in zip(texts, split)]
        starts = [self._exact(parts[0] if easy else text) for text, parts, easy in zip(texts, split, plain)]
        self._learn(list(set().union(*starts).difference(self.pieces)))
        return [np.frombuffer(b"".join([*map(self.pieces.__getitem__, start),
                                        *map(self.words.__getitem__, parts[1:] if easy else ())]), np.int32)
                for start, parts, easy in zip(starts, split, plain)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the given tokens; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


_loaded: dict[str, Tokenizer] = {}


def _shipped(spark: SparkSession, path: str):
    """A function for tasks that returns the tokenizer in the file at ``path``.

    The file is read once, by Spark, and its text travels as a broadcast; a
    Python worker parses it once. Vocabularies are a few MB whatever the corpus.
    """
    definition = spark.sparkContext.broadcast(spark.read.text(path, wholetext=True).first()[0])

    def load() -> Tokenizer:
        if path not in _loaded:
            _loaded[path] = Tokenizer(definition.value)
        return _loaded[path]

    return load


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``token_ids``, the tokens of ``text``."""
    load = _shipped(docs.sparkSession, tokenizer_file)
    docs = docs.drop("token_ids")
    schema = StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load()
        for batch in batches:
            texts = batch.column("text").cast(pa.string()).fill_null("")
            for part in by_size(pc.binary_length(texts).to_numpy(zero_copy_only=False), 1 << 20):
                ids = tokenizer.encode(texts[part].to_pylist())
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "token_ids"])

    return docs.mapInArrow(run, schema)


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """``tokens`` with ``decoded``, the text that ``token_ids`` stand for."""
    load = _shipped(tokens.sparkSession, tokenizer_file)
    tokens = tokens.drop("decoded")
    schema = StructType([*tokens.schema.fields, StructField("decoded", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load()
        for batch in batches:
            lists = batch.column("token_ids")
            for part in by_size(pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False), 1 << 20):
                texts = [tokenizer.decode(x.values.to_numpy()) if x.is_valid else "" for x in lists[part]]
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())],
                                                 [*rows.schema.names, "decoded"])

    return tokens.mapInArrow(run, schema)


def token_round_trip(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decode(encode(docs, path).drop("text"), path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
