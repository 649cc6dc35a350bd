"""Secrets in every version of a set of files, each different text scanned once.

Texts are addressed by their SHA-256. A ledger, a Parquet table in a folder of the
caller's, keeps for each address which rules have scanned it and what they found. A
run scans only the pairs of text and rule version that the ledger lacks, appends
them, and joins all findings back to every path that ever held the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``least`` characters are dropped.

    Raise ``version`` with every change, so that texts seen before are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Assignments to telling names, cloud access keys and long hexadecimal numbers.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Private keys, signed web tokens, tokens of code hosts and chat tools, and passwords inside addresses.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("host_token", r"(?:gh[opusr]_|glpat-|xox[abprs]-)[A-Za-z0-9-]+", least=24),
    Rule("address", r"://[^\s/:@]{1,128}:[^\s/:@]{1,128}@"),
)

#: Copies of an address among which the join on it deals out a text that very many versions share.
_SALTS = 16
_BLOCK = 256
_SPANS = "array<struct<rule:string,start:long,end:long>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _totals(sizes: Column) -> Column:
    """Running totals of an array, with 0 in front."""
    return F.aggregate(sizes, F.array(F.lit(0).cast("long")), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))


def _ends(sizes: Column) -> Column:
    """Running totals of an array that may be very long: within blocks first, as each step copies what is there."""

    def joined(blocks: Column) -> Column:
        last = F.transform(blocks, lambda b: F.element_at(b, -1))
        return _with(_totals(last), lambda bases: F.flatten(F.transform(blocks, lambda b, i: F.transform(F.slice(b, 2, _BLOCK), lambda x: x + F.get(bases, i)))))

    starts = F.sequence(F.lit(1), F.size(sizes), F.lit(_BLOCK))
    return _with(F.transform(starts, lambda at: _totals(F.slice(sizes, at, _BLOCK))), joined)


def spans(text: Column, rule: Rule) -> Column:
    """Places (``rule``, ``start``, ``end``) of a rule's matches: leftmost first, not overlapping, characters from 0."""

    def lengths(group: int) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)), lambda m: F.length(m).cast("long"))

    # What stands between matches tells where they are; the piece after the last one has no match to go with.
    gaps = F.transform(F.split(text, rule.pattern, -1), lambda gap: F.length(gap).cast("long"))
    sizes = F.filter(F.arrays_zip(gaps.alias("gap"), lengths(0).alias("whole"), lengths(rule.group).alias("judged")), lambda m: m["whole"].isNotNull())

    def placed(matches: Column) -> Column:
        ends = _ends(F.transform(matches, lambda m: m["gap"] + m["whole"]))
        return F.zip_with(matches, ends, lambda m, end: F.struct(F.lit(rule.name).alias("rule"), (end - m["whole"]).alias("start"), end.alias("end"), m["judged"].alias("judged")))

    kept = F.filter(_with(sizes, placed), lambda p: p["judged"] >= rule.least)
    return F.when(text.rlike(rule.pattern), F.transform(kept, lambda p: F.struct(p["rule"], p["start"], p["end"]))).otherwise(F.array().cast(_SPANS))


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{ledger}/_SUCCESS")
    return spark.read.parquet(ledger) if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path) else None


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """Scan every text of ``versions`` for the rules that haven't seen it yet; returns the ledger.

    The ledger has a row for each text and run that scanned it: ``blob`` (the text's
    SHA-256), ``rules`` (those that ran) and ``spans``. A NULL text counts as empty.
    If a run dies, nothing of it is in the ledger, and the next one repeats it.
    """
    spark = versions.sparkSession
    text, wanted = F.coalesce(F.col(text_col), F.lit("")), F.array(*[F.lit(rule.name) for rule in rules])
    texts = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    known = _read_ledger(spark, ledger)
    if known is None:
        unseen = texts.distinct().withColumn("todo", wanted)
    else:
        done = known.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
        todo = texts.select("blob").distinct().join(done, "blob", "left").select("blob", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))).alias("todo"))
        todo = todo.where(F.size("todo") > 0).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
        dealt = texts.withColumn("salt", F.floor(F.rand(7) * _SALTS).cast("int"))
        unseen = dealt.join(todo, ["blob", "salt"]).drop("salt").distinct()
    found = [F.when(F.array_contains("todo", rule.name), spans(F.col("text"), rule)).otherwise(F.array().cast(_SPANS)) for rule in rules]
    unseen.select("blob", F.col("todo").alias("rules"), F.concat(*found).alias("spans")).write.mode("append").parquet(ledger)
    return spark.read.parquet(ledger)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, path_cols: tuple[str, ...] = ("path",), text_col: str = "text") -> DataFrame:
    """One row per version: its ``path_cols``, ``blob`` and ``findings`` (``kind``, ``start``, ``end``).

    Findings come by start, then in the order of ``rules``; without any the array is
    empty. Repeated rows give a row each, NULL paths too; other columns are not read.
    """
    names = [rule.name for rule in rules]
    rank = F.create_map(*[x for i, name in enumerate(names) for x in (F.lit(name), F.lit(i))])
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    entries = update_ledger(versions, ledger, rules, text_col)
    current = F.filter("spans", lambda s: s["rule"].isin(names))
    ordered = F.array_sort(F.transform(F.flatten(F.collect_set("current")), lambda s: F.struct(s["start"].alias("start"), rank[s["rule"]].alias("rank"), s["end"].alias("end"))))
    found = entries.select("blob", current.alias("current")).where(F.size("current") > 0).groupBy("blob").agg(ordered.alias("found"))
    findings = F.transform("found", lambda s: F.struct(F.get(kinds, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    paths = versions.select(*path_cols, F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("blob"))
    return paths.join(found, "blob", "left").select(*path_cols, "blob", F.coalesce(findings, F.array().cast("array<struct<kind:string,start:long,end:long>>")).alias("findings"))
