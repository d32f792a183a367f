"""Resolving free-text user locations to countries, and the per-country reports.

Resolution works on distinct upper-cased locations, never per user, and never pairs
every location with every rule. Instead each location yields the few substrings a
rule could equal, and those join the rules on equality:

* whole-word mode (the default): a rule matches when its pattern occurs with no
  letter or digit right before or after it. For a pattern that starts and ends with
  a letter or digit, such an occurrence begins at the start of a letter/digit run
  and ends at the end of one, spanning as many runs as the pattern has. So the
  candidates are, for every run start and every ``k`` up to the largest run count of
  any pattern, the text spanning ``k`` runs;
* substring mode: a rule matches anywhere, inside words too. The candidates are all
  substrings whose length equals some pattern's length.

Both candidate lists are extracted with one regular expression per length inside the
JVM; the rules table is a small fixed dimension that is broadcast after a size check.
Patterns that start or end with another character (none in the shipped rules) are
matched with a boundary-aware regular expression against that small remainder.
Null and empty locations never enter the join: they are a hot key and resolve to
``Unknown`` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forumlens.operators.joins import broadcast_if_small

UNKNOWN = "Unknown"
ALNUM = r"[\p{L}\p{N}]"
NON_ALNUM = r"[^\p{L}\p{N}]"


def _word_candidates(loc, max_runs: int):
    arrays = []
    for k in range(1, max_runs + 1):
        span = f"{ALNUM}+(?:{NON_ALNUM}+{ALNUM}+){{{k - 1}}}" if k > 1 else f"{ALNUM}+"
        regex = f"(?<!{ALNUM})(?=({span})(?!{ALNUM}))"
        arrays.append(F.regexp_extract_all(loc, F.lit(regex), 1))
    return F.array_distinct(F.flatten(F.array(*arrays)))


def _substring_candidates(loc, lengths: list[int]):
    arrays = [F.regexp_extract_all(loc, F.lit(f"(?s)(?=(.{{{n}}}))"), 1) for n in lengths]
    return F.array_distinct(F.flatten(F.array(*arrays)))


def resolve_locations(locations: DataFrame, rules: DataFrame, mode: str = "word") -> DataFrame:
    """``(loc, country)`` for distinct upper-cased, non-empty locations ``loc`` that a rule matches.

    The matching rule with the lowest ``priority`` wins.
    """
    if mode not in ("word", "substring"):
        raise ValueError("mode must be 'word' or 'substring'")
    r = rules.select("priority", "pattern", "country")
    starts_ends_alnum = F.col("pattern").rlike(f"^{ALNUM}(.*{ALNUM})?$")
    if mode == "word":
        regular = r.where(starts_ends_alnum)
        irregular = r.where(~starts_ends_alnum)
        max_runs = regular.select(
            F.max(F.size(F.regexp_extract_all("pattern", F.lit(f"{ALNUM}+"), 0)))
        ).first()[0] or 0
        cands = _word_candidates(F.col("loc"), max_runs) if max_runs else None
    else:
        regular = r.where(F.length("pattern") > 0)
        irregular = r.limit(0)
        lengths = sorted(x[0] for x in regular.select(F.length("pattern")).distinct().collect())
        cands = _substring_candidates(F.col("loc"), lengths) if lengths else None

    matches = None
    if cands is not None:
        exploded = locations.select("loc", F.explode(cands).alias("pattern"))
        matches = exploded.join(broadcast_if_small(regular), "pattern").select("loc", "priority", "country")
    if mode == "word" and irregular.limit(1).count() > 0:
        # Rare rules with a non-alphanumeric first or last character: a boundary regex
        # against the (small, broadcast) remainder of the rules.
        escaped = F.concat(F.lit(r"\Q"), F.col("pattern"), F.lit(r"\E"))
        boundary = F.concat(F.lit(f"(?<!{ALNUM})"), escaped, F.lit(f"(?!{ALNUM})"))
        extra = locations.join(broadcast_if_small(irregular), F.regexp_like(F.col("loc"), boundary)).select(
            "loc", "priority", "country"
        )
        matches = extra if matches is None else matches.unionByName(extra)
    if matches is None:
        return locations.select("loc", F.lit(None).cast("string").alias("country")).limit(0)
    return matches.groupBy("loc").agg(F.min_by("country", "priority").alias("country"))


def resolve_country(users: DataFrame, rules: DataFrame, mode: str = "word",
                    known_only: bool = False) -> DataFrame:
    """Each user account with its country: ``(sites, userid, name, reputation, country)``.

    ``users`` may hold exact copies. Null, empty and unmatched locations give
    ``Unknown`` (dropped with ``known_only``).
    """
    u = users.select(
        "sites", F.col("id").alias("userid"), F.col("displayname").alias("name"), "reputation",
        "location",
    ).distinct().withColumn("loc", F.upper("location"))
    has_loc = F.col("loc").isNotNull() & (F.col("loc") != "")
    located = u.where(has_loc)
    resolved = resolve_locations(located.select("loc").distinct(), rules, mode)
    matched = located.join(resolved, "loc", "left")
    unlocated = u.where(~has_loc).withColumn("country", F.lit(None).cast("string"))
    out = matched.unionByName(unlocated).select(
        "sites", "userid", "name", "reputation",
        F.coalesce(F.col("country"), F.lit(UNKNOWN)).alias("country"),
    )
    if known_only:
        out = out.where(F.col("country") != UNKNOWN)
    return out


def with_country_code(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``countrycode`` by exact country name; countries without a code drop out."""
    c = codes.select(F.col("name").alias("country"), F.col("country_code").alias("countrycode"))
    return df.join(broadcast_if_small(c), "country")


def rules_without_code(rules: DataFrame, codes: DataFrame) -> DataFrame:
    """Rules whose country is missing from the code table (their users would drop out)."""
    return rules.join(codes.select(F.col("name").alias("country")), "country", "left_anti")


def users_per_country(located: DataFrame, codes: DataFrame) -> DataFrame:
    """``(country, usercount, countrycode)``: user accounts per coded country."""
    counts = located.groupBy("country").agg(F.count("*").alias("usercount"))
    return with_country_code(counts, codes).select("country", "usercount", "countrycode")


def reputation_per_country(located: DataFrame, codes: DataFrame) -> DataFrame:
    """``(country, reputation, countrycode)``: summed reputation per coded country."""
    sums = located.groupBy("country").agg(F.sum("reputation").cast("bigint").alias("reputation"))
    return with_country_code(sums, codes).select("country", "reputation", "countrycode")


def top_user_per_country(located: DataFrame) -> DataFrame:
    """Distinct ``(username, country, reputation)`` of users at their country's top reputation.

    The per-country maximum is a grouped aggregate (combined map-side, so a country
    holding most users is no hot key). It has one row per country, so adaptive
    execution sees its size at run time and broadcasts it to the users.
    """
    known = located.where(F.col("country") != UNKNOWN)
    best = known.groupBy("country").agg(F.max("reputation").alias("reputation"))
    return (
        known.join(best, ["country", "reputation"])
        .select(F.col("name").alias("username"), "country", "reputation")
        .distinct()
    )


def top_n_reputation(located: DataFrame, codes: DataFrame, n: int = 100) -> DataFrame:
    """``(country, reputation, countrycode)``: mean reputation of users ranked ``<= n``.

    A user's rank is one plus the number of users of the country with strictly higher
    reputation, so ties can admit more than ``n`` users. Users are first counted per
    ``(country, reputation)``; only the ``n`` highest distinct reputations per country
    can have rank ``<= n``, and Spark applies that per-group limit before the window's
    shuffle, so a huge country sends at most ``n`` rows per task to its window.
    """
    known = located.where(F.col("country") != UNKNOWN)
    per_value = known.groupBy("country", "reputation").agg(F.count("*").alias("users"))
    order = Window.partitionBy("country").orderBy(F.desc("reputation"))
    top_values = per_value.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= n)
    higher = F.sum("users").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ranked = top_values.withColumn("rank", F.coalesce(higher, F.lit(0)) + 1).where(F.col("rank") <= n)
    means = ranked.groupBy("country").agg(
        (F.sum(F.col("reputation") * F.col("users")) / F.sum("users")).alias("reputation")
    )
    return (
        with_country_code(means, codes)
        .select("country", "reputation", "countrycode")
        .orderBy(F.desc("reputation"), "country")
    )


def _rule_sql(mode: str) -> str:
    boundary = ("regexp_matches(loc, '(^|[^\\p{L}\\p{N}])' || regexp_escape(pattern) || "
                "'($|[^\\p{L}\\p{N}])')")
    cond = boundary if mode == "word" else "true"
    return f"""
u AS (SELECT DISTINCT sites, id, displayname, reputation, upper(location) AS loc FROM users),
hits AS MATERIALIZED (SELECT DISTINCT u.loc, r.priority, r.pattern FROM u JOIN location_rules r
                      ON contains(u.loc, r.pattern) WHERE u.loc <> ''),
best AS (SELECT loc, min(priority) AS pr FROM hits WHERE {cond} GROUP BY loc),
located AS (SELECT u.sites, u.id AS userid, u.displayname AS name, u.reputation,
                   coalesce(r.country, 'Unknown') AS country
            FROM u LEFT JOIN best b ON b.loc = u.loc
            LEFT JOIN location_rules r ON r.priority = b.pr)"""


# Oracle SQL (DuckDB) for the country reports over the raw tables.
RESOLVE_COUNTRY_SQL = f"WITH {_rule_sql('word')}\nSELECT * FROM located"
RESOLVE_COUNTRY_SUBSTRING_SQL = f"WITH {_rule_sql('substring')}\nSELECT * FROM located"
USERS_PER_COUNTRY_SQL = f"""WITH {_rule_sql('word')}
SELECT country, CAST(count(*) AS BIGINT) AS usercount, c.country_code AS countrycode
FROM located JOIN country_codes c ON c.name = located.country GROUP BY country, c.country_code
"""
REPUTATION_PER_COUNTRY_SQL = f"""WITH {_rule_sql('word')}
SELECT country, CAST(sum(reputation) AS BIGINT) AS reputation, c.country_code AS countrycode
FROM located JOIN country_codes c ON c.name = located.country GROUP BY country, c.country_code
"""
TOP_USER_PER_COUNTRY_SQL = f"""WITH {_rule_sql('word')}
SELECT DISTINCT name AS username, country, reputation FROM located l
WHERE country <> 'Unknown'
  AND reputation = (SELECT max(reputation) FROM located x WHERE x.country = l.country)
"""
TOP100_REPUTATION_SQL = f"""WITH {_rule_sql('word')},
k AS (SELECT country, reputation, rank() OVER (PARTITION BY country ORDER BY reputation DESC) AS rk
      FROM located WHERE country <> 'Unknown')
SELECT k.country, avg(reputation)::DOUBLE AS reputation, c.country_code AS countrycode
FROM k JOIN country_codes c ON c.name = k.country WHERE rk <= 100
GROUP BY k.country, c.country_code ORDER BY reputation DESC, k.country
"""

