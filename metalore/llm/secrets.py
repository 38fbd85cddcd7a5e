"""Credentials in texts, judged by who else has them.

Patterns find candidates; each candidate's value is then counted over the
whole corpus by distinct repositories and owners.  A value that many owners
share is a copied example; one that a single owner has looks live.  Long mixed
tokens without a telling name count as credentials only in the second case.

Everything is a DataFrame expression.  Matches are marked in the text by
control characters, and their places follow from the lengths of what stands
between the marks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metalore.llm.storage import beside_other_columns, stored


@dataclass(frozen=True)
class Kind:
    """A kind of credential: what leads up to the value, the value, and its least length."""

    name: str
    lead: str
    value: str
    shortest: int


NAMED = (
    Kind("assign", r"""(?=[aApPsStT])(?i:pass(?:word|wd)|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 8),
    Kind("access", "", "AKIA[A-Z0-9]{12,}", 16),
    Kind("hex", "", "[0-9a-f]{32,}", 32),
)
#: Long tokens of mixed letters and digits without a name: credentials only if one owner alone has them.
BARE = Kind("bare", r"(?<![A-Za-z0-9+/_=-])", "(?=[A-Za-z0-9+/_-]{24})(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]++", 24)
_KINDS = (*NAMED, BARE)


def _parts(text: Column, kind: Kind) -> Column:
    """The text cut before each match; a match's lead and value end with marks of their own.

    NULL for a text without a match, which is only searched, never copied.
    """
    marked = F.regexp_replace(text, f"({kind.lead})({kind.value})", "\x01$1\x02$2\x03")
    return F.when(text.rlike(kind.lead + kind.value), F.split(marked, "\x01"))


def _marks(parts: Column, number: int, kind: Kind) -> Column:
    """For each part its leading match, if any, and lengths; nothing for a text without a match."""
    def mark(part: Column, place: Column) -> Column:
        lead, rest = F.substring_index(part, "\x02", 1), F.substring_index(part, "\x02", -1)
        value = F.substring_index(rest, "\x03", 1)
        matched = place > 0
        return F.struct(
            F.lit(number).alias("kind"), place.alias("place"),
            F.when(matched, F.length(lead) + F.length(value)).otherwise(0).cast("long").alias("size"),
            F.when(matched, F.length(part) - 2).otherwise(F.length(part)).cast("long").alias("stretch"),
            F.when(matched & (F.length(value) >= kind.shortest), F.sha2(value, 256)).alias("value"))

    return F.transform(F.coalesce(parts, F.array().cast("array<string>")), mark)


def find_secrets(documents: DataFrame, repository: str, owner: str, text: str = "text") -> DataFrame:
    """Add ``secrets``: an array of (start, end, kind, value, repositories, owners), by start and then kind.

    Places count characters from 0, ends exclusive.  Matches of one kind don't
    overlap; ``bare`` ones overlap no other kind and are listed only if one
    owner alone has the value.  ``value`` is the value's SHA-256;
    ``repositories`` and ``owners`` say in how many it occurs (NULLs count as
    none).  A NULL text has no secrets.  The column ``text`` is not kept; a
    column already named ``secrets`` is replaced; repeated rows stay.
    """
    kept = [c for c in documents.columns if c not in (text, "secrets")]
    # The text's own marks become a character that no pattern takes, which keeps all places.
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = F.contains(whole, F.lit("\x01")) | F.contains(whole, F.lit("\x02")) | F.contains(whole, F.lit("\x03"))
    clean = F.when(marked, F.translate(whole, "\x01\x02\x03", "\x04\x04\x04")).otherwise(whole)
    parts = {f"parts_{k.name}": _parts(F.col("clean_text"), k) for k in _KINDS}
    marks = F.concat(*(_marks(F.col(name), i, k) for i, (name, k) in enumerate(zip(parts, _KINDS))))
    rows = stored(documents.withColumn("clean_text", clean).withColumns(parts).select(
        F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("id"), F.xxhash64(F.col(repository)).alias("repository"),
        F.col(repository).isNull().alias("no_repository"), F.xxhash64(F.col(owner)).alias("owner"), F.col(owner).isNull().alias("no_owner"),
        marks.alias("marks")), "secret-marks")

    each = rows.filter(F.size("marks") > 0).select("id", "repository", "no_repository", "owner", "no_owner", F.inline("marks"))
    before = Window.partitionBy("id", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    found = (each.withColumn("start", F.coalesce(F.sum("stretch").over(before), F.lit(0)))
             .filter(F.col("value").isNotNull()).withColumn("end", F.col("start") + F.col("size")))
    # A value is first counted once per owner and repository, so a copied one is spread before its counts meet.
    holders = found.groupBy("value", "owner", "no_owner", "repository", "no_repository").agg(F.lit(1).alias("one"))
    spread = holders.groupBy("value").agg(
        F.countDistinct(F.when(~F.col("no_repository"), F.col("repository"))).alias("repositories"),
        F.countDistinct(F.when(~F.col("no_owner"), F.col("owner"))).alias("owners"))
    found = found.select("id", "kind", "start", "end", "value").join(spread, "value")

    named = F.col("kind") < len(NAMED)
    by_start = Window.partitionBy("id").orderBy("start", "kind")
    reached = F.max(F.when(named, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.min(F.when(named, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (next_start.isNull() | (next_start >= F.col("end")))
    found = found.withColumn("free", free).filter(named | (F.col("free") & (F.col("owners") <= 1)))
    names = F.array(*(F.lit(k.name) for k in _KINDS))
    secrets = found.groupBy("id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end", "value", "repositories", "owners"))),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), names[s["kind"]].alias("kind"), s["value"].alias("value"),
                           s["repositories"].alias("repositories"), s["owners"].alias("owners"))).alias("secrets"))
    none = F.array().cast(secrets.schema["secrets"].dataType)
    return rows.select("row", "id").join(secrets, "id", "left").select("row.*", F.coalesce("secrets", none).alias("secrets"))


def report_secrets(documents: DataFrame) -> DataFrame:
    """Counts and places of each document's credentials; sources are the owners, documents their repositories."""
    found = find_secrets(documents.select("doc_id", "source", "text"), repository="doc_id", owner="source")
    named = F.filter("secrets", lambda s: s["kind"] != BARE.name)
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k.name).alias(f"n_{k.name}") for k in NAMED),
                        F.sha2(places(named), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def mask_secrets(documents: DataFrame, repository: str, owner: str, example_owners: int = 5) -> DataFrame:
    """Overwrite credentials in ``text`` with asterisks, which keeps all other places.

    Values that at least ``example_owners`` owners share are copied examples and stay.  All other columns stay
    as they are, NULL texts stay NULL, and texts of any length are searched whole.
    """
    return beside_other_columns(documents, ("text", repository, owner), lambda rows: _masked(rows, repository, owner, example_owners))


def _masked(documents: DataFrame, repository: str, owner: str, example_owners: int) -> DataFrame:
    keyed = documents.withColumn("text_key", F.sha2("text", 256))
    own = lambda s: s["owners"] < example_owners
    found = find_secrets(keyed.select("text_key", "text", F.col(repository).alias("repository"), F.col(owner).alias("owner")), "repository", "owner")
    found = found.select("text_key", F.filter("secrets", own).alias("masked")).filter(F.size("masked") > 0).dropDuplicates(["text_key"])
    cover = lambda text, s: F.overlay(text, F.repeat(F.lit("*"), (s["end"] - s["start"]).cast("int")), (s["start"] + 1).cast("int"))
    masked = F.when(F.col("masked").isNotNull(), F.aggregate("masked", F.col("text"), cover)).otherwise(F.col("text"))
    return keyed.join(found, "text_key", "left").withColumn("text", masked).select(documents.columns)
