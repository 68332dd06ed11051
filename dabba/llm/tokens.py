"""Token counts of whole texts, from counts of their distinct pre-tokens."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.rows import read_corpus_table, text_bytes
from dabba.session import shared_dir

TOKEN_LIMIT = 2048
# The commonest pre-tokens go to every executor, at most so many; the others
# meet their counts in a join.
COMMON = 400_000
# A task passes its counts on when it holds so many pre-tokens.
HELD = 1_000_000


def piece_counter(file: str) -> Callable[[list[str]], list[int]]:
    """A function giving the number of tokens of each string.

    ``file`` holds the JSON of a tokenizer that drops white space, so that the
    words between white space can be counted one by one; for any other this
    raises ValueError.  Special strings count as the library's default has it.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if tokenizer.encode(" \n ", add_special_tokens=False).ids:
        raise ValueError("the tokenizer keeps white space, so its pre-tokens reach beyond words")
    return lambda words: [len(found.ids) for found in tokenizer.encode_batch(words, add_special_tokens=False)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter = Counter()

    def flush() -> pa.RecordBatch:
        words, counts = pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())
        return pa.RecordBatch.from_arrays([words.cast(pa.string()), counts], names=["word", "n"])

    for batch in batches:
        for text in text_bytes(batch.column(0)):
            held.update(text.split())
            if len(held) > HELD:
                yield flush()
                held = Counter()
    yield flush()


def count_pieces(docs: DataFrame, file: str) -> DataFrame:
    """(word, n, pieces) of every distinct word: how often it occurs and its number of tokens."""
    source = docs.sparkSession.sparkContext.broadcast(file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        pieces = piece_counter(source.value)
        for batch in batches:
            counts = pa.array(pieces(batch.column(0).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], names=["word", "n", "pieces"])

    words = docs.select(F.col("text").cast("string")).mapInArrow(_count_words, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).mapInArrow(encode, "word string, n long, pieces long")


def _common_from(pieces: DataFrame) -> int:
    """The least frequency, to a power of the eighth root of two, that at most COMMON words reach."""
    step = F.ceil(F.log2("n") * 8)
    steps = sorted(pieces.groupBy(step.alias("step")).count().collect(), reverse=True)
    total, least = 0, 8 * 64
    for row in steps:
        total += row["count"]
        if total > COMMON:
            break
        least = row.step
    return least


def _known_and_rare(common):
    """A function over (row, doc_id, text) giving a row for each document and each of its rare words."""
    names = ["row", "doc_id", "n_bytes", "tokens", "word", "n"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.value

        def rows(batch: pa.RecordBatch):
            for row, doc_id, text in zip(
                batch.column(0).to_pylist(), batch.column(1).to_pylist(), text_bytes(batch.column(2))
            ):
                tokens, rare = 0, []
                for word, n in Counter(text.split()).items():
                    pieces = known.get(word)
                    if pieces is None:
                        rare.append((row, None, None, 0, word.decode(), n))
                    else:
                        tokens += n * pieces
                # No word has a tab, so this row finds no match in the join.
                yield row, doc_id, len(text), tokens, f"\t{row}", 0
                yield from rare

        for batch in batches:
            found = rows(batch)
            while part := list(islice(found, 100_000)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names=names)

    return scan


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit``).

    ``tokenizer`` is the path of a tokenizer's JSON file that the driver can
    read.  Every distinct word of the corpus is tokenized once; a document's
    count is the sum over its words' frequencies.  Null and empty texts have
    no tokens, and repeated rows each get their row.
    """
    shared_dir(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as source:
        pieces = count_pieces(docs, source.read()).checkpoint()
    frequent = F.ceil(F.log2("n") * 8) >= _common_from(pieces)
    known = {row.word.encode(): row.pieces for row in pieces.where(frequent).toLocalIterator()}
    common = docs.sparkSession.sparkContext.broadcast(known)
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    parts = texts.mapInArrow(
        _known_and_rare(common), "row long, doc_id long, n_bytes long, tokens long, word string, n long"
    )
    total = F.sum(F.col("tokens") + F.col("n") * F.coalesce("pieces", F.lit(0)))
    return (
        parts.join(pieces.where(~frequent).select("word", "pieces"), "word", "left")
        .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), total.alias("n_tokens"))
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )


def run_count_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents, by the file ``tokenizer`` or word_bpe_49k.json in TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_corpus_table(spark, root, "documents"), tokenizer)
