"""Quality filtering by weak supervision: rules vote or abstain, and their votes are weighed.

Each rule looks at one property of a text and votes *sound*, *junk* or abstains. No rule has to
pass on its own. Expectation-maximisation over all documents estimates how often sound and junk
texts get each vote from each rule, and a document is kept when its posterior probability of
being sound is high enough. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.llm.names import free_names

BLANKS = "\t\n\x0b\f\r "
SOUND, ABSTAIN, JUNK = 1, 0, -1

#: Per rule: the share it looks at, up to which it votes sound, and from which it votes junk.
RULES = {
    "symbols": (0.02, 0.1),  # characters of #*$%&|<> per word
    "capitals": (0.15, 0.4),  # upper-case letters per character of the words
    "duplicate_lines": (0.34, 0.6),  # lines that repeat an earlier line
    "repeated_words": (0.3, 0.45),  # words in repeated three-word windows
    "word_length": (2.0, 5.0),  # distance of the mean word length from 6 characters
    "unpunctuated": (0.5, 0.995),  # one less the sentence marks per ten words
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words covered by a three-word window that occurs twice or more in ``words``.

    Windows are compared by a 64-bit hash of their words. Sorting them with their positions
    brings equal ones together, so a text of n words takes n log n steps.
    """
    n = F.size(words)
    window = lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")
    )
    windows = F.when(n >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), window)))

    def repeated(ordered: Column) -> Column:
        near = lambda x, j: (F.get(ordered, j - 1)["h"] == x["h"]) | (F.get(ordered, j + 1)["h"] == x["h"])
        return F.sort_array(F.transform(F.filter(ordered, lambda x, j: F.coalesce(near(x, j), F.lit(False))), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, j: F.least(F.lit(3), F.coalesce(F.get(starts, j + 1) - s, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    return F.coalesce(_let(_let(windows, repeated), covered), F.lit(0)).cast("long")


def text_stats(text: Column) -> Column:
    """An array holding one struct of counts of a whole text, to be exploded into columns.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``n_lines`` (lines with a word), ``n_capitals`` and ``n_stops``. NULL counts as empty.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    length = lambda x: F.char_length(x).cast("long")
    return F.transform(
        F.array(F.struct(words.alias("w"), lines.alias("l"))),
        lambda t: F.struct(
            F.size(t["w"]).cast("long").alias("n_words"),
            length(F.array_join(t["w"], "")).alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size(t["l"]) - F.size(F.array_distinct(t["l"]))).cast("long").alias("n_dup_lines"),
            _repeated_words(t["w"]).alias("n_repeat_words"),
            F.size(t["l"]).cast("long").alias("n_lines"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            F.regexp_count(text, F.lit(r"[.!?…。！？؟।]")).cast("long").alias("n_stops"),
        ),
    )


def base_failed(s: Column, least_words: int = 50) -> Column:
    """Texts too short or too repetitive to be judged by votes."""
    return (s["n_words"] < least_words) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def votes(s: Column) -> Column:
    """A struct with each rule's vote on the counts ``s``; a share without a base abstains."""
    share = {
        "symbols": F.try_divide(s["n_symbols"], s["n_words"]),
        "capitals": F.try_divide(s["n_capitals"], s["word_chars"]),
        "duplicate_lines": F.try_divide(s["n_dup_lines"], s["n_lines"]),
        "repeated_words": F.try_divide(s["n_repeat_words"], s["n_words"]),
        "word_length": F.abs(F.try_divide(s["word_chars"], s["n_words"]) - 6),
        "unpunctuated": 1 - F.try_divide(10 * s["n_stops"], s["n_words"]),
    }
    vote = lambda x, good, bad: F.when(x <= good, SOUND).when(x >= bad, JUNK).otherwise(ABSTAIN)
    return F.struct(*[vote(share[rule], *limits).alias(rule) for rule, limits in RULES.items()])


@dataclass(frozen=True)
class VoteModel:
    """The share of sound texts, and per rule how often sound and junk texts get each vote."""

    sound: float
    given_sound: dict[str, dict[int, float]]
    given_junk: dict[str, dict[int, float]]

    def probability(self, v: Column) -> Column:
        """Posterior probability that a text with the votes ``v`` is sound."""

        def odds(rule: str) -> Column:
            ratio = {k: F.log(F.lit(self.given_sound[rule][k] / self.given_junk[rule][k])) for k in (SOUND, ABSTAIN, JUNK)}
            return F.when(v[rule] == SOUND, ratio[SOUND]).when(v[rule] == JUNK, ratio[JUNK]).otherwise(ratio[ABSTAIN])

        start = F.log(F.lit(self.sound / (1 - self.sound)))
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, map(odds, RULES), start)))


#: Where the estimate starts: most texts are sound, and a junk vote on a sound text is rare.
START = VoteModel(
    0.8,
    {r: {SOUND: 0.94, ABSTAIN: 0.055, JUNK: 0.005} for r in RULES},
    {r: {SOUND: 0.7, ABSTAIN: 0.1, JUNK: 0.2} for r in RULES},
)


#: The largest share of sound texts that a rule may be thought to call junk. Without this bound the
#: estimate can explain a rule that finds its own kind of junk alone as often being wrong.
MOST_ERRORS = 0.01


def fit_votes(voted: DataFrame, steps: int = 10, weight: float = 20.0) -> VoteModel:
    """Estimate a :class:`VoteModel` from the column ``votes`` of all rows.

    The rows shrink to one per combination of votes (at most 3 to the number of rules) before
    the first step, so a step reads a few hundred rows at any corpus size. The starting values
    count as ``weight`` documents, which settles rules that never vote and empty tables.
    """
    combos = voted.groupBy("votes").agg(F.count("*").cast("double").alias("n")).coalesce(1).checkpoint()
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col("votes")[r].alias("vote")) for r in RULES]))
    model = START
    for _ in range(steps):
        weighed = combos.select("n", (F.col("n") * model.probability(F.col("votes"))).alias("sound"), each.alias("v"))
        sums = weighed.groupBy("v").agg(F.sum("sound"), F.sum(F.col("n") - F.col("sound")))
        seen = {(v.rule, v.vote): (sound, junk) for v, sound, junk in sums.toLocalIterator()}
        first = next(iter(RULES))
        total = [sum(seen.get((first, k), (0, 0))[side] for k in (SOUND, ABSTAIN, JUNK)) for side in (0, 1)]

        def given(start: dict, side: int) -> dict:
            share = lambda r, k: (seen.get((r, k), (0, 0))[side] + weight * start[r][k]) / (total[side] + weight)
            return {r: {k: share(r, k) for k in (SOUND, ABSTAIN, JUNK)} for r in RULES}

        sound = (total[0] + weight * START.sound) / (sum(total) + weight)
        given_sound = given(START.given_sound, 0)
        for shares in given_sound.values():
            errors = max(0.0, shares[JUNK] - MOST_ERRORS)
            shares[JUNK], shares[ABSTAIN] = shares[JUNK] - errors, shares[ABSTAIN] + errors
        last, model = model.sound, VoteModel(sound, given_sound, given(START.given_junk, 1))
        if abs(model.sound - last) < 1e-4:
            break
    return model


def with_stats(docs: DataFrame, into: str = "quality_stats") -> DataFrame:
    """Every row of ``docs`` with its counts as one struct column, computed once a row."""
    return docs.select("*", F.explode(text_stats(F.col("text"))).alias(into))


def judged(docs: DataFrame, folder: str, threshold: float = 0.5) -> DataFrame:
    """Per document: its counts, ``base_failed``, ``sound`` (posterior) and ``kept``.

    Counts are written to ``folder`` once and read by the estimate and the verdict. NULL and
    empty texts have no words and fail the base rules; repeated rows are judged alike.
    """
    stats = with_stats(docs.select("doc_id", "text"), "s").select("doc_id", "s")
    stats.write.mode("error").parquet(folder)
    stats = docs.sparkSession.read.parquet(folder).withColumn("votes", votes(F.col("s")))
    model = fit_votes(stats.where(~base_failed(F.col("s"))))
    sound = model.probability(F.col("votes"))
    return stats.select("doc_id", "s.*", base_failed(F.col("s")).alias("base_failed"), sound.alias("sound")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("sound") >= threshold)
    )


def keep_sound(docs: DataFrame, folder: str, threshold: float = 0.5, least_words: int = 1) -> DataFrame:
    """The rows of ``docs`` whose text passes, with the columns of ``docs`` unchanged.

    A text has to have ``least_words`` and no more than half of its words in repeated windows;
    the weighed votes decide on the rest. Texts without words and NULL ones go. The rows are
    written to ``folder`` with their counts, which are thus made once, and never shuffled.
    """
    (name,) = free_names(docs, "quality_stats")
    with_stats(docs, name).write.mode("error").parquet(folder)
    s = F.col(name)
    counted = docs.sparkSession.read.parquet(folder).where(~base_failed(s, max(1, least_words)))
    sound = fit_votes(counted.select(votes(s).alias("votes"))).probability(votes(s))
    return counted.where(sound >= threshold).drop(name)
