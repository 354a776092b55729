import random
from datetime import UTC, datetime, timedelta

import pytest

from rowcast.llm.url_lists import ACTIONS, build_validity_intervals, with_block_status
from tests.builders import NOON, table
from tests.comparisons import to_sorted_tuples, get_physical_plan
from tests.llm.corpora import add_extra_columns

ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp"
)
CAPTURES_SCHEMA = "id int, url string, fetched_at timestamp"
ONE_MICROSECOND = timedelta(microseconds=1)


def timestamp_for_day(day_offset: float) -> datetime:
    return NOON + timedelta(days=day_offset)


def get_url_decisions(
    spark, captures: list[tuple], entries: list[tuple], *columns: str
) -> list[tuple]:
    captures_df = table(
        spark,
        [(capture_id, *row) for capture_id, row in enumerate(captures)],
        CAPTURES_SCHEMA,
    )
    captures_df = add_extra_columns(captures_df, "pattern blocked labels instant scale")
    result_df = with_block_status(
        captures_df,
        add_extra_columns(table(spark, entries, ENTRIES_SCHEMA), "url block"),
    )
    assert "NestedLoop" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)
    return [row[1:] for row in to_sorted_tuples(result_df.select("id", *columns))]


def test_entries_are_valid_until_superseded(spark):
    entries = [
        ("spam", "Example.ORG.", "block", timestamp_for_day(0)),
        ("spam", "https://example.org/", "block", timestamp_for_day(0)),
        ("spam", "example.org", "remove", timestamp_for_day(0)),
        ("spam", "example.org", "remove", timestamp_for_day(0.25)),
        ("spam", "example.org", "ALLOW", timestamp_for_day(400)),
        (None, "example.org", "block", timestamp_for_day(1)),
        ("spam", None, "block", timestamp_for_day(1)),
        ("spam", "example.org", "unknown", timestamp_for_day(2)),
        ("spam", "example.org", None, timestamp_for_day(2)),
        ("spam", "example.org", "block", None),
    ]
    assert to_sorted_tuples(
        build_validity_intervals(table(spark, entries, ENTRIES_SCHEMA))
    ) == [
        (None, "example.org", "block", timestamp_for_day(1), None),
        ("spam", "example.org", "allow", timestamp_for_day(400), None),
        ("spam", "example.org", "block", timestamp_for_day(0), timestamp_for_day(0.25)),
    ]


def test_interval_includes_start_and_excludes_end(spark):
    entries = [
        ("spam", "example.org", "block", timestamp_for_day(0)),
        ("spam", "example.org", "remove", timestamp_for_day(9)),
    ]
    timestamps = [
        timestamp_for_day(0) - ONE_MICROSECOND,
        timestamp_for_day(0),
        timestamp_for_day(9) - ONE_MICROSECOND,
        timestamp_for_day(9),
        None,
    ]
    actual = get_url_decisions(
        spark,
        [("http://example.org", fetched_at) for fetched_at in timestamps],
        entries,
        "blocked",
    )
    assert actual == [(False,), (True,), (True,), (False,), (False,)]


def test_patterns_match_whole_host_labels_and_path_segments(spark):
    entries = [
        ("a", "example.org", "block", timestamp_for_day(0)),
        ("b", "example.org/open", "allow", timestamp_for_day(0)),
        ("a", "[2001:db8::1]", "block", timestamp_for_day(0)),
    ]
    expected = {
        "HTTPS://user@WWW.Example.org.:8080/x?q=1#top": True,
        "http://example.org/opened": True,
        "http://example.org/Open": True,
        "http://example.org?next=/open": True,
        "http://[2001:db8::1]:80/": True,
        "http://example.org/" + "deep/" * 100_000: True,
        "http://ex%61mple%2Eorg/": True,
        "http://example.org\\@example.net/": True,
        "http://example.org/open/../closed": True,
        "http://example.org/open/%2e%2E/closed": True,
        "http://example.org/open%2Fpage": True,
        "http://example.org/%6Fpen/100%/%zz/%ff/a+b": False,
        "http://example.org/.././" + "deep/" * 50_000 + "../" * 50_000 + "open": False,
        "http://example.org//open/page": False,
        "http://badexample.org/": False,
        "http://example.org.example.net/example.org": False,
        "http://example.org@example.net/": False,
        "not a url": False,
        "": False,
        None: False,
    }
    actual = get_url_decisions(
        spark, [(url, timestamp_for_day(1)) for url in expected], entries, "blocked"
    )
    assert actual == [(blocked,) for blocked in expected.values()]


def test_decisions_match_history_replay_for_each_capture(spark, either_join):
    rng = random.Random(0)
    hosts = ["example.org", "a.example.org", "b.a.example.org"]
    paths = ["", "/x", "/x/y"]
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    offsets = (rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 15)) for _ in range(150))
    timestamps = [epoch + ONE_MICROSECOND * offset for offset in offsets]
    history = [
        (
            rng.choice("pq"),
            *(rng.choice(values) for values in (hosts, paths, ACTIONS, timestamps)),
        )
        for _ in range(400)
    ]
    fetches = [
        (
            rng.choice(hosts),
            rng.choice(paths),
            rng.choice(timestamps) + ONE_MICROSECOND * rng.randint(-1, 1),
        )
        for _ in range(500)
    ] * 2

    def replay_history(host: str, path: str, fetched_at: datetime) -> tuple:
        state = {}
        for list_name, host_suffix, path_prefix, action, effective_at in sorted(
            history, key=lambda entry: (entry[4], ACTIONS.index(entry[3]))
        ):
            if (
                effective_at <= fetched_at
                and host.endswith(host_suffix)
                and path.startswith(path_prefix)
            ):
                precedence = (
                    len(host_suffix),
                    len(path_prefix),
                    action == "block",
                    effective_at,
                    list_name,
                    host_suffix + path_prefix,
                )
                state[list_name, host_suffix, path_prefix] = (
                    None if action == "remove" else precedence
                )
        return max(
            filter(None, state.values()), default=(0, 0, False, None, None, None)
        )[2:]

    captures = [
        (f"https://{host}{path}", fetched_at) for host, path, fetched_at in fetches
    ]
    entries = [
        (list_name, host + path, action, effective_at)
        for list_name, host, path, action, effective_at in history
    ]
    actual = get_url_decisions(
        spark, captures, entries, "blocked", "listed_since", "list_name", "pattern"
    )
    assert actual == [replay_history(*fetch) for fetch in fetches]


@pytest.mark.parametrize("n_captures, n_entries", [(0, 0), (0, 1), (1, 0)])
def test_empty_tables_block_nothing(spark, n_captures, n_entries):
    entries = [("a", "example.org", "block", timestamp_for_day(0))] * n_entries
    actual = get_url_decisions(
        spark,
        [("http://example.org", timestamp_for_day(1))] * n_captures,
        entries,
        "blocked",
    )
    assert actual == [(False,)] * n_captures
