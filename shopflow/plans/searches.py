"""What visitors search for, word by word, also inside unspaced Chinese phrases."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.text import keyword_words
from shopflow.operators.lookup import MAX_BROADCAST_BYTES
from shopflow.operators.sequence import with_next_row
from shopflow.operators.stage import stage
from shopflow.plans import applog, changes as C, traffic as T

HAN = r"^\p{IsHan}"


def pieces(phrase: Column) -> Column:
    """The distinct words of a phrase, cut wherever Han and other characters meet."""
    cut = F.transform(keyword_words(phrase), lambda w: F.regexp_extract_all(w, F.lit(r"\p{IsHan}+|\P{IsHan}+"), 0))
    return F.array_distinct(F.flatten(cut))


class LongestWords:
    """Splits a text into the longest words of a dictionary, read from the left; what none begins is one character."""

    def __init__(self, words: Collection[str]):
        self.words = frozenset(words)
        self.lengths = sorted({len(w) for w in self.words} - {0}, reverse=True)

    def __call__(self, text: str) -> Iterator[str]:
        at = 0
        while at < len(text):
            n = next((n for n in self.lengths if text[at:at + n] in self.words and at + n <= len(text)), 1)
            yield text[at:at + n]
            at += n


def register_splitter(spark: SparkSession, name: str, tokenizer: Callable[[str], Iterable[str]]) -> None:
    """Offer ``tokenizer`` in SQL as a table function: ``FROM searches, LATERAL name(phrase)`` gives one row per ``word``."""

    class Splitter:
        def eval(self, phrase: str) -> Iterator[tuple[str]]:
            for word in tokenizer(phrase) if phrase is not None else ():
                yield (word,)

    spark.udtf.register(name, F.udtf(Splitter, returnType="word STRING"))


def catalog_words(changes: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> list[str]:
    """The Han words of all product names, for a dictionary that every worker holds; too many of them are an error."""
    names = C.current_state(C.table_changes(changes, "sku_info", once=False), keep_deleted=True)
    words = stage(names.select(F.explode(pieces(F.col("sku_name"))).alias("word")).filter(F.col("word").rlike(HAN)).distinct())
    size = words.agg(F.sum(F.octet_length("word"))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"the product names hold {size} bytes of words, more than the {max_bytes} that workers may hold")
    return [r.word for r in words.collect()]


def search_words(pages: DataFrame, tokenizer: Callable[[str], Iterable[str]]) -> DataFrame:
    """Per word: searches that hold it, their devices, and those whose device views a product next.

    ``tokenizer`` splits unspaced Han text.  It sees every distinct piece once, however often it is searched for.
    """
    spark = pages.sparkSession
    after = with_next_row(pages, "mid", T.ORDER, "event_ts", ["page_id"])
    found = F.coalesce(F.col("next.page_id") == "good_detail", F.lit(False))
    searches = stage(after.filter(T.SEARCHES).select(*applog.KEY, "mid", found.alias("found"), F.explode(pieces(F.col("item"))).alias("piece")))
    register_splitter(spark, "split_han", tokenizer)
    split = spark.sql("SELECT piece, word FROM {pieces}, LATERAL split_han(piece)",
                      pieces=searches.filter(F.col("piece").rlike(HAN)).select("piece").distinct())
    words = searches.join(split, "piece", "left").withColumn("keyword", F.coalesce("word", "piece"))
    return words.select(*applog.KEY, "mid", "found", "keyword").distinct().groupBy("keyword").agg(
        F.count("*").alias("search_ct"), F.count_distinct("mid").alias("device_ct"), F.count_if("found").alias("detail_ct"))


def search_word_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search words, with Chinese phrases split by the words of the product catalog."""
    words = catalog_words(C.records(spark, data_dir, ("catalog",)))
    return search_words(T.read_views(spark, data_dir), LongestWords(words))
