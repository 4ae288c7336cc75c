"""Spelling variants: words of a corpus that differ by one character, grouped under their frequent form.

The beginnings of all words form a trie and their endings another one. Each trie node gets a
number, so a word with one character skipped is a pair of integers: the node before the gap and
the node after it. Two words of equal length that share such a pair differ by one replaced
character; a word whose halves meet in a pair is a skipped word with one character less. Equal
pairs mean equal strings, so no candidate needs a second look.

Sorted words take little room in files, by whose size Spark decides what to broadcast, but many
times that in memory. All tables here grow with the vocabulary, so every join asks for a merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import stored

WORD = r"[A-Za-zÀ-ÿ]+"
LEAST_CHARS, LEAST_COUNT, FORM_RATIO = 5, 3, 2
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_counts(docs: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in ``text``; A to Z are lower-cased after a first count."""
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    found = found.where(F.length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n"))
    lower = F.translate("word", CAPITALS, CAPITALS.lower()).alias("word")
    return found.select(lower, "n").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _trie_nodes(words: DataFrame, part: Column) -> DataFrame:
    """``id`` and ``nodes``: the numbers of the trie nodes of a word's parts, by length from 0.

    ``part`` is the part of ``word`` that has ``k`` characters. The root has number -1.
    """
    parts = words.select("id", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("k"), "word").select("id", "k", part.alias("part"))
    numbers = stored(parts.select("part").distinct().select("part", F.monotonically_increasing_id().alias("node")), "trie")
    numbered = parts.join(numbers.hint("merge"), "part").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("k", "node"))).alias("nodes"))
    return numbered.select("id", F.concat(F.array(F.lit(-1).cast("long")), "nodes.node").alias("nodes")).hint("merge")


def near_words(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and ``best`` (``n`` negated and ``id``) of each word with a near one.

    ``words`` has distinct ``word`` values, their ``id`` in the order of the words, and ``n``. A
    pair of nodes has one member for each character that fits its gap and at most one without
    a character, so groups are as small as the alphabet.
    """
    before = _trie_nodes(words, F.expr("left(word, k)")).withColumnRenamed("nodes", "before")
    after = _trie_nodes(words, F.expr("right(word, k)")).withColumnRenamed("nodes", "after")
    both = words.join(before, "id").join(after, "id").withColumn("size", F.length("word"))
    # Of equal neighbouring characters only skipping the first one counts as a deletion.
    first = F.expr("i = 0 OR substr(word, i + 1, 1) != substr(word, i, 1)")
    skipped = both.select("*", F.explode(F.expr("sequence(0, size - 1)")).alias("i")).select(
        F.expr("before[i]").alias("left"), F.expr("after[size - i - 1]").alias("right"), "id", "n", F.when(first, 1).otherwise(2).alias("kind")
    )
    whole = both.select("*", F.explode(F.expr("sequence(0, size)")).alias("i")).select(
        F.expr("before[i]").alias("left"), F.expr("after[size - i]").alias("right"), "id", "n", F.lit(0).alias("kind")
    )
    members = skipped.union(whole).groupBy("left", "right").agg(F.collect_list(F.struct((-F.col("n")).alias("n"), "id", "kind")).alias("members")).where("size(members) > 1")
    one = members.select(F.explode("members").alias("one"), "members")
    near = F.expr("filter(members, x -> x.id != one.id AND ((x.kind > 0 AND one.kind > 0) OR x.kind + one.kind = 1))")
    found = one.select("one.id", near.alias("near")).where("size(near) > 0").select("id", F.size("near").alias("n_near"), F.array_min("near").alias("best"))
    return found.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("best.n", "best.id")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``id`` and ``root``, the end of the chain of forms that starts at ``id``.

    Each round doubles the steps taken. Forms at least double in frequency, so chains are short.
    """
    reached = forms.select("id", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("id").alias("root"), F.col("root").alias("further")).hint("merge")
        moved = stored(reached.join(onward, "root", "left").select("id", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        reached = moved.select("id", "root")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT, ratio: float = FORM_RATIO) -> DataFrame:
    """The frequent form of every word in the texts, found among the words one character away.

    Words are runs of letters (A to Z in lower case) of at least ``least_chars`` characters and
    ``least_count`` occurrences ``n``. Near words differ by one inserted, deleted or replaced character; ``n_near``
    counts them. ``form`` is the near word of largest ``n`` (ties: the smallest), if it occurs at least
    ``ratio`` times as often as the word, and ``form_n`` its ``n``; else both are null. ``root`` follows the
    forms to the last one. Null texts have no words; columns besides ``text`` are ignored.
    """
    counted = word_counts(docs, least_chars, least_count)
    words = stored(counted.repartitionByRange("word").sortWithinPartitions("word").withColumn("id", F.monotonically_increasing_id()), "words")
    near = stored(near_words(words), "near-words").hint("merge")
    linked = words.join(near, "id", "left").select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best")).alias("best"))
    forms = linked.where("best IS NOT NULL").select("id", F.col("best.id").alias("form"))
    names = words.select("id", "word").hint("merge")
    out = linked.join(names.toDF("form_id", "form"), F.col("best.id") == F.col("form_id"), "left").join(_roots(forms).toDF("id", "root_id").hint("merge"), "id", "left")
    out = out.join(names.toDF("root_id", "root"), "root_id", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", (-F.col("best.n")).alias("form_n"))
