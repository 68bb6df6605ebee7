"""Document quality: base text rules, then a band of perplexity per language.

Every document's log perplexity under a modified Kneser-Ney model of other documents
of its language (see ``ngram_model``) is held against its language's band, which lies
around the median of documents that pass the base rules. Text above the band is noise,
or not in its language. Text below it is too predictable: lists, tables and patterns. The band
reaches further up than down, as a good text may quote another language, code or names.

A NULL text counts as empty and fails the base rules. A NULL language is a
language of its own. Repeated rows are counted and judged alike. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordwise import session
from ordwise.llm import ngram_model, tokens
from ordwise.tables import load

RULES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SCORED = "row long, doc_id long, lang string, " + ", ".join(f"{c} long" for c in RULES)
PACKED_NAMES = [f.split()[0] for f in ngram_model.PACKED.split(", ")]
CUT = pa.schema([(name, {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[kind])
                 for name, kind in map(str.split, f"{SCORED}, {ngram_model.PACKED}".split(", "))])
SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"


def text_rules(text: str) -> tuple[int, int, int, int, int]:
    """The RULES values of one text."""
    words = text.encode().split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(seen := set(windows)) < len(windows):
        number = dict(zip(seen, range(len(seen))))
        at = np.fromiter(map(number.__getitem__, windows), np.int64, len(windows))
        again = np.bincount(at)[at] > 1
        inside = np.zeros(len(words), bool)
        for shift in range(3):
            inside[shift:shift + len(again)] |= again
        repeated = int(inside.sum())
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def cut_texts(docs: DataFrame, tokenizer: str, ranges: int) -> DataFrame:
    """Two kinds of rows from one pass over ``docs`` (row, doc_id, lang, language, text).

    Those with a ``row`` hold a text's base rule values, the others packed pairs of many texts.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer)
        held: list[tuple[int, int, np.ndarray]] = []
        size = 0

        def packed() -> Iterator[pa.RecordBatch]:
            for values in ngram_model.packed_pairs(*map(list, zip(*held)), ranges):
                yield _with_nulls(dict(zip(PACKED_NAMES, ([v] for v in values))))

        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            yield _with_nulls({c: batch[c] for c in ("row", "doc_id", "lang")} | dict(
                zip(RULES, zip(*map(text_rules, texts)))) if texts else {})
            for row, language, ids in zip(batch["row"].to_pylist(), batch["language"].to_pylist(),
                                          encoder.encode(texts)):
                pairs = ngram_model.pair_hashes(np.frombuffer(ids, "<u4"))
                if len(pairs):
                    held.append((row, language, pairs))
                    size += len(pairs)
                if size > ngram_model.BATCH_TOKENS:
                    yield from packed()
                    held, size = [], 0
        if held:
            yield from packed()

    return docs.mapInArrow(cut, f"{SCORED}, {ngram_model.PACKED}")


def _with_nulls(columns: dict) -> pa.RecordBatch:
    """A batch of ``cut_texts`` from some of its columns."""
    rows = len(next(iter(columns.values()), []))
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c := columns.get(f.name), pa.Array) else pa.array(c or [None] * rows, f.type) for f in CUT],
        schema=CUT)


def score(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Base rule values and log perplexity per row of ``docs`` (doc_id, lang, text), 0 for texts of under two tokens."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    named = docs.select(row_hash(docs).alias("row"), F.col("doc_id").cast("long"), "lang",
                        F.xxhash64("lang").alias("language"), "text")
    with session.few_texts_at_once(docs.sparkSession):
        cut = session.materialize(cut_texts(named, tokenizer, 1 + size // ngram_model.RANGE_BYTES), "cut-texts")
    fits = ngram_model.log_probabilities(
        cut.filter("pairs IS NOT NULL"), tokens.encoder(tokenizer).tokenizer.get_vocab_size())
    scored = session.materialize(cut.filter("pairs IS NULL").select("row", "doc_id", "lang", *RULES).join(
        fits.select("row", (-F.col("log_probability") / F.col("pairs")).alias("log_perplexity")), "row", "left")
        .fillna(0.0, "log_perplexity"), "scored")
    session.discard(cut)
    return scored


def row_hash(docs: DataFrame) -> Column:
    """A name for each different (doc_id, lang, text) of ``docs``, by which rows can be found again."""
    return F.xxhash64(docs["doc_id"], docs["lang"], docs["text"].isNull(), docs["text"])


def judge_documents(docs: DataFrame, tokenizer: str, above: float = 30, below: float = 4,
                    topic_tokens: int = 1000) -> DataFrame:
    """Rule values, base_failed, log perplexity, its language's band for a text of that length, and kept.

    The band reaches ``above`` and ``below`` standard deviations from the
    language's median. A mean over n tokens scatters by one over the root of n,
    and documents differ among each other as much as stretches of
    ``topic_tokens`` tokens do, so the band is wider for short texts. The
    deviations are taken from the quartiles, which outliers don't move.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = score(docs, tokenizer).withColumn("base_failed", failed)

    def with_band(df: DataFrame, **values: Column) -> DataFrame:
        bands = df.filter(~F.col("base_failed")).groupBy(F.col("lang").alias("_lang")).agg(
            *(v.alias(k) for k, v in values.items()))
        return df.join(bands, F.col("lang").eqNullSafe(F.col("_lang")), "left").drop("_lang")

    centred = with_band(scored, _middle=F.percentile_approx("log_perplexity", 0.5, 10_000)) \
        .withColumn("_unit", F.sqrt(1 / F.greatest("n_words", F.lit(1)) + 1 / F.lit(topic_tokens)) / 0.6745)
    deviation = (F.col("log_perplexity") - F.col("_middle")) / F.col("_unit")
    judged = with_band(centred, _quartiles=F.percentile_approx(deviation, [0.25, 0.75], 10_000)) \
        .withColumn("lowest", F.col("_middle") + below * F.col("_unit") * F.col("_quartiles")[0]) \
        .withColumn("highest", F.col("_middle") + above * F.col("_unit") * F.col("_quartiles")[1])
    kept = ~F.col("base_failed") & F.col("log_perplexity").between(F.col("lowest"), F.col("highest"))
    return judged.drop("_middle", "_unit", "_quartiles").withColumn("kept", F.coalesce(kept, F.lit(False)))


def good_documents(docs: DataFrame, tokenizer: str, **options) -> DataFrame:
    """The rows of ``docs`` that are kept, with their columns unchanged."""
    kept = judge_documents(docs, tokenizer, **options).filter("kept").select(F.col("row").alias("_row"))
    return docs.join(kept, row_hash(docs) == kept["_row"], "left_semi")


def run_judge_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Whether each stored document is kept, and why."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    return judge_documents(docs, tokens.tokenizer_path("word_bpe_49k.json", tokenizer_dir)).select(
        "doc_id", *RULES, "base_failed", "kept", "lang", "log_perplexity", "lowest", "highest")
