"""Point-in-time matching of URL captures against blocklists and allowlists, as of fetch time.

A list is a change log of entries: `list_name`, `pattern`, `action` (`block`, `allow` or
`remove`) and `effective_at`. A pattern is a host, which also matches its subdomains, plus optional
leading path segments: `example.org/forum` matches `https://www.example.org/forum/1?page=2`.
Scheme, userinfo, port, query and fragment are ignored. Only paths are case-sensitive.

URLs are normalised as in a browser, so that equivalent forms cannot bypass a list: percent escapes
are decoded, backslashes become slashes, and `.` and `..` in a capture's path are resolved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.distributed.ordered import with_running_aggregates
from rowcast.llm.columns import temp_column_name
from rowcast.sources import staging

# In ascending order of precedence, used to break ties between entries.
ACTIONS = ("remove", "allow", "block")

_SCHEME_AND_USERINFO = r"(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
# Group 1 captures the host and group 2 the path. An optional port between them is skipped.
_URL_PATTERN = rf"^\s*{_SCHEME_AND_USERINFO}(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_SCALE_BITS = 6
_MAX_TIMESTAMP_MICROS = (1 << 63) - 1


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert the change log to `list_name`, `pattern`, `action`, `valid_from` and `valid_to`.

    An entry is valid from its timestamp until that of the next entry for the same list and pattern
    (exclusive); `valid_to` is null for the latest entry. Timestamp ties resolve to `block`, then
    `allow`, then `remove`. Entries without a host, a timestamp or a known action are dropped, and a
    null list name is treated as a separate list. Each pattern's history is sorted in daily buckets.
    """
    actions = F.array(*map(F.lit, ACTIONS))
    changes = (
        entries.select(
            F.col("list_name").cast("string"),
            *_parse_url("pattern"),
            F.array_position(actions, F.lower("action"))
            .cast("int")
            .alias("precedence"),
            F.col("effective_at").try_cast("timestamp").alias("valid_from"),
        )
        .filter("size(labels) > 0 AND precedence > 0 AND valid_from IS NOT NULL")
        .groupBy(
            "list_name",
            _build_pattern(F.col("labels"), F.col("segments")),
            "valid_from",
        )
        .agg(F.element_at(actions, F.max("precedence")).alias("action"))
        .withColumn("block", -F.floor(F.unix_seconds("valid_from") / 86_400))
    )
    keys = ["list_name", "pattern"]
    latest_first = [F.desc("valid_from")]
    intervals = with_running_aggregates(
        changes, keys, latest_first, F.min, {"valid_to": F.col("valid_from")}
    )
    return intervals.filter("action != 'remove'").select(
        *keys, "action", "valid_from", "valid_to"
    )


def with_block_status(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a `blocked` flag and the best-matching list entry to each capture (`url`, `fetched_at`).

    The entry is reported as `list_name`, `pattern` and `listed_since`. Among entries valid at fetch
    time, the longest host takes precedence, then the longest path; ties resolve to `block`.
    Captures with no match, URL or timestamp are not blocked and have nulls in those three columns.
    """
    staging_area = staging.create_persistent_staging(captures.sparkSession, "url-lists")
    intervals, max_host_depth, max_path_depth = staging_area.measured(
        _with_bucket_scale(build_validity_intervals(entries)),
        F.max("n_labels"),
        F.max("n_segments"),
    )
    scales = staging_area.join_side(intervals.select("pattern", "scale").distinct())
    buckets = F.explode(F.sequence(_time_bucket("first"), _time_bucket("last"))).alias(
        "period"
    )
    bucketed_intervals = staging_area.join_side(intervals.select("*", buckets))

    url = F.col("url").cast("string")
    fetched_micros = F.unix_micros(F.col("fetched_at").try_cast("timestamp"))
    parsed = captures.select(url, fetched_micros.alias("instant"), *_parse_url("url"))
    parsed = parsed.withColumn(
        "segments", _resolve_dot_segments(F.col("segments"), max_path_depth)
    )
    patterns = _candidate_patterns(max_host_depth, max_path_depth)
    match_rank = F.struct(
        "n_labels", "n_segments", "action", "valid_from", "list_name", "pattern"
    )
    best_matches = (
        parsed.select("url", "instant", F.explode(patterns).alias("pattern"))
        .join(scales, "pattern")
        .withColumn("period", _time_bucket("instant"))
        .join(bucketed_intervals, ["pattern", "scale", "period"])
        .filter("instant BETWEEN first AND last")
        .groupBy("url", "instant")
        .agg(F.max(match_rank))
    )

    url_col, time_col, entry_col = temp_cols = [temp_column_name() for _ in range(3)]
    join_cond = (url == F.col(url_col)) & (fetched_micros == F.col(time_col))
    output_cols = {
        "blocked": F.col(entry_col)["action"].eqNullSafe("block"),
        "list_name": F.col(entry_col)["list_name"],
        "pattern": F.col(entry_col)["pattern"],
        "listed_since": F.col(entry_col)["valid_from"],
    }
    joined = captures.join(
        staging_area.join_side(best_matches.toDF(*temp_cols)), join_cond, "left"
    )
    return joined.withColumns(output_cols).drop(*temp_cols)


def _parse_url(url_col: str) -> list[Column]:
    """Parse a URL column into host `labels` and path `segments`."""
    url = F.translate(F.col(url_col).cast("string"), "\\", "/")
    host, path = (
        _percent_decode(F.regexp_extract(url, _URL_PATTERN, group)) for group in (1, 2)
    )
    return [
        F.array_remove(F.split(F.lower(host), r"\."), "").alias("labels"),
        F.array_remove(F.array_remove(F.split(F.rtrim(path), "/"), ""), ".").alias(
            "segments"
        ),
    ]


def _percent_decode(component: Column) -> Column:
    """Decode percent escapes, preserving encoded slashes, bare percent signs and plus signs."""
    escaped = F.regexp_replace(component, r"%(?!\p{XDigit}{2})|%(?=2[Ff])", "%25")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def _resolve_dot_segments(segments: Column, max_depth: int) -> Column:
    """Resolve `..` segments and return the first `max_depth` segments of the resulting path."""

    def make_state(n_to_skip: Column, resolved: Column) -> Column:
        return F.struct(n_to_skip.alias("pending"), resolved.alias("kept"))

    def merge_segment(acc: Column, segment: Column) -> Column:
        n_to_skip, resolved = acc["pending"], acc["kept"]
        return (
            F.when(segment == "..", make_state(n_to_skip + 1, resolved))
            .when(n_to_skip > 0, make_state(n_to_skip - 1, resolved))
            .otherwise(
                make_state(
                    n_to_skip,
                    F.slice(F.concat(F.array(segment), resolved), 1, max_depth),
                )
            )
        )

    initial_state = make_state(F.lit(0), F.array().cast("array<string>"))
    return F.aggregate(F.reverse(segments), initial_state, merge_segment)["kept"]


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments).alias("pattern")


def _candidate_patterns(max_host_depth: int, max_path_depth: int) -> Column:
    """Generate every pattern that matches a URL, up to the given host and path depths."""
    host_depths = F.sequence(F.lit(1), F.lit(max(max_host_depth, 1)))
    host_depths = F.slice(host_depths, 1, F.array_size("labels"))
    path_depths = F.sequence(
        F.lit(0), F.least(F.array_size("segments"), F.lit(max_path_depth))
    )

    def build_host_patterns(n_labels: Column) -> Column:
        host = F.slice("labels", -n_labels, n_labels)
        return F.transform(
            path_depths,
            lambda depth: _build_pattern(host, F.slice("segments", 1, depth)),
        )

    return F.flatten(F.transform(host_depths, build_host_patterns))


def _with_bucket_scale(intervals: DataFrame) -> DataFrame:
    """Add each interval's inclusive bounds in microseconds (`first`, `last`) and bucket `scale`.

    Time is divided into buckets of 2 ** `scale` microseconds, each scale 64 times as coarse as the
    previous one. An interval uses the finest scale whose buckets are at least as long as it is, so
    it overlaps one or two buckets. A capture therefore joins to at most 66 intervals per list,
    pattern and scale, regardless of the length of the history.
    """
    first = F.unix_micros("valid_from")
    last = F.unix_micros("valid_to") - 1
    bits = F.ceil(F.log2(last - first + 1) / _SCALE_BITS) * _SCALE_BITS
    return intervals.withColumns(
        {
            "first": first,
            "last": F.coalesce(last, F.lit(_MAX_TIMESTAMP_MICROS)),
            "scale": F.least(bits, F.lit(63)).cast("int"),
            "n_labels": F.size(F.split(F.substring_index("pattern", "/", 1), r"\.")),
            "n_segments": F.regexp_count("pattern", F.lit("/")),
        }
    ).drop("valid_to")


def _time_bucket(micros_col: str) -> Column:
    return F.call_function("shiftright", F.col(micros_col), F.col("scale"))
