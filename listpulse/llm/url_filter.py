"""Allow or block URLs by site rules, and by character language models where no rule fits.

URLs that rules decide are the labelled examples. Two variable-order Markov
models learn the characters of allowed and of blocked URLs; another URL is
judged by the difference of its two log-likelihoods per character, against a
threshold set on labelled URLs that the models did not see. Every labelled URL
counts; character sequences are counted in tables of a fixed size, by hash, so
the models stay small however many URLs there are.
"""

from __future__ import annotations

import math
import string
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listpulse.llm.tables import read_table, stored

START, END = "\x02", "\x03"
# Character sequences that a task counts before it sends them off.
MOST_GRAMS = 300_000
# Scores are told apart by this much when the threshold is set.
SCORE_STEP = 0.001


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host, its subdomains, and the paths that start with the rule's."""

    verdict: str
    site: str  # host and path, such as "example.org/en/"

    @property
    def host(self) -> str:
        return self.site.partition("/")[0]

    @property
    def path(self) -> str:
        return self.site[len(self.host) :]


SITE_RULES = (
    SiteRule("allow", "org/"),
    SiteRule("block", "example.org/es/"),
    SiteRule("block", "example.org/en/1"),
    SiteRule("allow", "com/fr/"),
    SiteRule("block", "com/de/"),
)


@dataclass(frozen=True)
class Training:
    """Shape of the models. They learn from every labelled URL."""

    slots: int = 1 << 20  # places of each table of counts
    order: int = 5  # characters of context at most
    held_out: int = 5  # one in so many labelled URLs sets the threshold


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path; both empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def fitting_rule(rules: Sequence[SiteRule]) -> tuple[Column, Column]:
    """Site and verdict of the longest rule that fits the columns ``host`` and ``path``."""
    site, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.site), r.site)):
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit(f".{rule.host}")) & F.startswith("path", F.lit(rule.path))
        site = F.when(fits, F.lit(rule.site)).otherwise(site)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return site, verdict


class MarkovModel:
    """Character probabilities after the longest known context, smoothed by those after shorter ones.

    Sequences that share a slot are counted together.
    """

    def __init__(self, slots: int):
        self.grams, self.totals, self.kinds = (np.zeros(slots, np.int64) for _ in range(3))

    def _slot(self, text: str) -> int:
        return zlib.crc32(text.encode()) % len(self.grams)

    def probability(self, context: str, character: str) -> float:
        """Witten-Bell smoothing; unseen characters share what the shortest context leaves."""
        p = 1 / 0x110000
        for length in range(len(context) + 1):
            tail = context[len(context) - length :]
            slot = self._slot(tail)
            total = int(self.totals[slot])
            if not total:
                break
            kinds = int(self.kinds[slot])
            p = (min(int(self.grams[self._slot(tail + character)]), total) + kinds * p) / (total + kinds)
        return p


class UrlScorer:
    """Log-likelihood difference per character; above 0 the URL looks allowed."""

    def __init__(self, allowed: MarkovModel, blocked: MarkovModel, order: int):
        @lru_cache(maxsize=200_000)
        def ratio(context: str, character: str) -> float:
            return math.log(allowed.probability(context, character) / blocked.probability(context, character))

        self.ratio, self.order = ratio, order

    def score(self, url: str) -> float:
        text = START + url + END
        total = sum(self.ratio(text[max(0, i - self.order) : i], text[i]) for i in range(1, len(text)))
        return total / (len(text) - 1)


def _gram_batches(order: int):
    def rows_of(grams: dict[str, Counter[str]]) -> pa.RecordBatch:
        rows = [(v, g, n) for v, own in grams.items() for g, n in own.items()]
        columns = list(zip(*rows)) or [(), (), ()]
        types = (pa.string(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["verdict", "gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[str, Counter[str]] = {}
        for batch in batches:
            for verdict, url in zip(batch.column("verdict").to_pylist(), batch.column("url_text").to_pylist()):
                text = START + url + END
                own = grams.setdefault(verdict, Counter())
                for i in range(1, len(text)):
                    own.update(text[start : i + 1] for start in range(max(0, i - order), i + 1))
                if len(own) > MOST_GRAMS:
                    yield rows_of(grams)
                    grams = {}
        yield rows_of(grams)

    return count


def train(labelled: DataFrame, training: Training = Training()) -> tuple[Broadcast, float] | None:
    """The models by verdict and the threshold, from all rows of ``(url_text, verdict)``.

    None if either verdict has no examples. Equal URLs count once.
    """
    urls = labelled.select("url_text", "verdict").distinct()
    held_out = F.pmod(F.crc32(F.col("url_text").cast("binary")), F.lit(training.held_out)) == 0
    counts = urls.where(~held_out).mapInArrow(_gram_batches(training.order), "verdict string, gram string, n long")
    counts = stored(counts.groupBy("verdict", "gram").agg(F.sum("n").alias("n")), "url-sequences")
    slot = lambda text: F.pmod(F.crc32(text.cast("binary")), F.lit(training.slots)).alias("slot")
    context = F.substring("gram", F.lit(1), F.length("gram") - 1)
    # The tables of counts bound what the driver gets.
    by_gram = counts.groupBy("verdict", slot(F.col("gram"))).agg(F.sum("n").alias("grams"))
    by_context = counts.groupBy("verdict", slot(context)).agg(F.sum("n").alias("totals"), F.count(F.lit(1)).alias("kinds"))
    models = {v: MarkovModel(training.slots) for v in ("allow", "block")}
    for found, names in ((by_gram.toArrow(), ["grams"]), (by_context.toArrow(), ["totals", "kinds"])):
        verdict = found.column("verdict").to_numpy()
        for v, model in models.items():
            own = verdict == v
            for name in names:
                getattr(model, name)[found.column("slot").to_numpy()[own]] = found.column(name).to_numpy()[own]
    if not all(model.totals.any() for model in models.values()):
        return None
    shared = labelled.sparkSession.sparkContext.broadcast(models)
    scored = urls.where(held_out).mapInArrow(_score_batches(shared, training.order), "url_text string, verdict string, score double")
    steps = scored.groupBy(F.floor(F.col("score") / SCORE_STEP).alias("step")).agg(
        F.count_if(F.col("verdict") == "allow").alias("allowed"), F.count_if(F.col("verdict") == "block").alias("blocked")
    )
    return shared, best_threshold([tuple(r) for r in steps.collect()])


def best_threshold(steps: Sequence[tuple[int, int, int]]) -> float:
    """The threshold with the highest mean accuracy over both verdicts; of equal ones, the nearest to 0.

    ``steps`` has the number of allowed and of blocked URLs for each step of the score.
    """
    n_allowed, n_blocked = (sum(step[i] for step in steps) for i in (1, 2))
    if not n_allowed or not n_blocked:
        return 0.0
    ordered = sorted(steps)
    borders = [(ordered[0][0], 1.0)]
    passed, stopped = n_allowed, 0
    for i, (step, allowed, blocked) in enumerate(ordered):
        passed, stopped = passed - allowed, stopped + blocked
        after = ordered[i + 1][0] if i + 1 < len(ordered) else step + 1
        # Between two scores, take the point nearest to 0.
        borders.append((min(max(0, step + 1), after), passed / n_allowed + stopped / n_blocked))
    return max(borders, key=lambda b: (b[1], -abs(b[0])))[0] * SCORE_STEP


def _score_batches(models: Broadcast, order: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = UrlScorer(models.value["allow"], models.value["block"], order)
        for batch in batches:
            scores = [scorer.score(text) if text else 0.0 for text in batch.column("url_text").to_pylist()]
            yield batch.append_column("score", pa.array(scores, pa.float64()))

    return score


def judge_urls(pages: DataFrame, rules: Sequence[SiteRule] = SITE_RULES, training: Training = Training()) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` for every row of ``pages``.

    ``rule`` and its verdict are those of the longest fitting rule. Elsewhere
    ``rule`` is null and the models decide on the whole URL; an absent one, or any URL while
    rules decide too few to train both models, scores 0 against threshold 0
    and is allowed. Repeated rows are judged each.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), F.coalesce("url", F.lit("")).alias("url_text"))
    site, verdict = fitting_rule(rules)
    judged = urls.select("*", site.alias("rule"), verdict.alias("verdict"))
    trained = train(judged.where(F.col("verdict").isNotNull()), training)
    if trained is None:
        scored, threshold = judged.withColumn("score", F.lit(0.0)), 0.0
    else:
        models, threshold = trained
        schema = T.StructType([*judged.schema.fields, T.StructField("score", T.DoubleType())])
        scored = judged.mapInArrow(_score_batches(models, training.order), schema)
    allowed = (F.col("url_text") == "") | (F.col("score") >= threshold)
    by_model = F.when(allowed, F.lit("allow")).otherwise(F.lit("block"))
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score")


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))
