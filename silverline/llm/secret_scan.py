"""Find secrets in texts, and tell live-looking ones from copied examples by who holds them.

Patterns find candidates. Each candidate value is hashed, and the hashes are
counted over the whole corpus by distinct repository and distinct owner. A
value that many owners carry is an example from some manual; a value that
one owner alone carries looks live. Some strings are secrets only by that: a
random-looking word or key block without a name is reported if no second
owner has it. Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from silverline.llm.support import durable, spread_lookup
from silverline.sources.tables import read_table


@dataclass(frozen=True)
class SecretKind:
    """A pattern, the group that holds the secret, and the least characters of that group."""

    name: str
    pattern: str
    group: int
    least: int


KINDS = (
    SecretKind("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretKind("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    SecretKind("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Secrets only if one owner alone has them: letters of both cases with three digits or more, and private keys.
OWNED_KINDS = (
    SecretKind("random", r"(?<![A-Za-z0-9])(?=[A-Z0-9]*[a-z])(?=[a-z0-9]*[A-Z])(?=(?:[A-Za-z]*[0-9]){3})[A-Za-z0-9]{20,}", 0, 20),
    SecretKind("key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 60),
)
#: Matches that are gathered at a time; each one copies those before it in its block.
BLOCK = 256


def _spans(text: Column, kind: SecretKind, order: int) -> Column:
    """Array of (start, order, end, kind, secret) of one kind's matches, by code points.

    Splitting at the pattern gives the pieces between matches, so a match
    starts after all pieces and matches before it. They are walked through in
    blocks, so time grows in line with the matches.
    """
    whole, secret = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    found = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), whole.alias("whole"), secret.alias("secret"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,secret:string>>")

    def add(so_far: Column, match: Column) -> Column:
        start = so_far["at"] + F.length(match["gap"])
        end = start + F.length(match["whole"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind.name).alias("kind"), match["secret"].alias("secret"))
        keep = F.length(match["secret"]) >= kind.least
        return F.struct(F.coalesce(end, start).alias("at"), F.when(keep, F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"]).alias("spans"))

    def blockwise(matches: Column) -> Column:
        def walk(blocks: Column, first: Column) -> Column:
            at = F.coalesce(F.try_element_at(blocks, F.lit(-1))["at"], F.lit(0))
            block = F.aggregate(F.slice(matches, first, BLOCK), F.struct(at.alias("at"), none.alias("spans")), add)
            return F.concat(blocks, F.array(block))

        firsts = F.sequence(F.lit(1), F.size(matches), F.lit(BLOCK))
        start = F.array().cast("array<struct<at:int,spans:array<struct<start:int,order:int,end:int,kind:string,secret:string>>>>")
        return F.flatten(F.aggregate(firsts, start, walk)["spans"])

    # as a lambda's argument, the matches are found once and not again for every block
    walked = F.transform(F.array(found), blockwise)[0]
    return F.when(text.rlike(kind.pattern), walked).otherwise(none)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", repository_col: str = "doc_id", example_owners: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``id_col`` and ``secrets``, an array in order of start and kind.

    An entry has start and end (code points, end exclusive), kind, secret,
    repositories and owners that hold the same value anywhere, and ``live``:
    false where ``example_owners`` or more owners hold it. Values of
    ``OWNED_KINDS`` are there if at most one owner holds them and no other
    kind's match covers part of them. NULL text has no secrets; a NULL owner or repository counts as none. Repeated rows each
    get a row; other columns are ignored.
    """
    text = F.col("text")
    rows = durable(
        docs.select(
            F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
            F.col(owner_col).alias("owner"), F.col(repository_col).alias("repository"),
        ).select("id", "row", "owner", "repository", F.array_sort(F.concat(*[_spans(text, k, i) for i, k in enumerate(KINDS + OWNED_KINDS)])).alias("found"))
    )
    held = rows.where(F.size("found") > 0).select("row", "owner", "repository", F.explode("found").alias("span"))
    # unnamed values inside other kinds' matches are known already
    def passed(order: Column) -> WindowSpec:
        return Window.partitionBy("row").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    named = F.col("span.order") < len(KINDS)
    before = F.max(F.when(named, F.col("span.end"))).over(passed(F.asc("span")))
    after = F.min(F.when(named, F.col("span.start"))).over(passed(F.desc("span")))
    apart = F.coalesce(before <= F.col("span.start"), F.lit(True)) & F.coalesce(after >= F.col("span.end"), F.lit(True))
    held = held.withColumn("apart", named | apart).where("apart").drop("apart")
    held = durable(held.withColumn("hash", F.sha2("span.secret", 256)))
    # distinct pairs first: a value copied a million times is one row per task before it moves
    owners = held.groupBy("hash", "owner").agg(F.lit(1).alias("one")).groupBy("hash").agg(F.count("owner").alias("owners"))
    repositories = held.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one")).groupBy("hash").agg(F.count("repository").alias("repositories"))
    judged = spread_lookup(held.select("row", "span", "hash"), owners.join(repositories.hint("merge"), "hash"), ["hash"], F.xxhash64("row"))
    judged = judged.where((F.col("span.order") < len(KINDS)) | (F.col("owners") <= 1))
    span = F.struct(*[F.col("span")[x].alias(x) for x in ("start", "order", "end", "kind", "secret")], "repositories", "owners", (F.col("owners") < example_owners).alias("live"))
    secrets = judged.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("secrets"))
    none = F.array().cast(secrets.schema["secrets"].dataType)
    return rows.select("id", "row").join(secrets.hint("merge"), "row", "left").select(F.col("id").alias(id_col), F.coalesce("secrets", none).alias("secrets"))


def secrets_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its secrets counted by kind, listed as kind:start:end, and told live from example."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def count(test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("secrets", test)).cast("long")

    def of_kind(kind: SecretKind) -> Column:
        return count(lambda s: s["kind"] == kind.name).alias(f"n_{kind.name}")

    def listed(secrets: Column | str) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(of_kind, KINDS),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin([k.name for k in KINDS]))), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: ~s["live"]).alias("n_example"),
    )
