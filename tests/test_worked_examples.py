"""Check job output against hand-computed results. All identifiers are synthetic."""

from datetime import date

from idweave.operators.audits import find_ownership_changes
from idweave.operators.feeds import compute_feed_impact
from idweave.plans import activity, campaigns, serving, structure
from tests.brute_force import digest
from tests.support import utc_timestamp, end, link, make_links_df, rows


def make_claim(account, identifier, day):
    return link(f"account={account}", identifier, "2024-06-30", day=day)


def test_ownership_change_requires_inactivity_from_all_previous_owners(spark):
    claims = [
        make_claim("ada", "phone=moved", "20240101"),
        make_claim("bo", "phone=moved", "20240201"),
        make_claim("cy", "phone=moved", "20240302"),
        make_claim("ada", "phone=too-soon", "20240201"),
        make_claim("cy", "phone=too-soon", "20240301"),
        make_claim("ada", "device=shared", "20240101"),
        make_claim("bo", "device=shared", "20240401"),
        make_claim("ada", "device=shared", "00000000"),
        make_claim("ada", "account=ada2", "20240101"),
    ]
    assert rows(
        find_ownership_changes(make_links_df(spark, claims), quiet_days=30)
    ) == {("phone", "moved", "bo", date(2024, 2, 1), "cy", date(2024, 3, 2), 3)}


def test_feed_impact_counts_contributions_unique_to_each_source(spark):
    claims = [
        link("a=1", "b=1", source="shop"),
        link("b=1", "a=1", source="app"),
        link("b=1", "c=1", source="app"),
        link("b=1", "c=1", source="app"),
        link("d=1", "d=1", source=None),
    ]
    assert rows(compute_feed_impact(make_links_df(spark, claims))) == {
        ("shop", 1, 0, 2, 0),
        ("app", 2, 1, 3, 1),
        (None, 0, 0, 1, 1),
    }


def make_event(event_id, identifier, event_time, amount=None, channel="web"):
    return (
        event_id,
        *end(identifier),
        channel,
        event_time and utc_timestamp(event_time),
        amount,
    )


def test_as_of_resolution_uses_links_received_before_event_date_and_keeps_all_events(
    spark, make_folder
):
    event_times = [
        "2024-01-05T23:59:59",
        "2024-01-06",
        "2024-01-31",
        "2024-02-06",
        "2024-02-08",
        None,
    ]
    arrivals = [
        ("n=b", "2024-01-05"),
        ("n=a", "2024-02-05"),
        ("n=a", "2024-02-07T23:59:59"),
    ]
    input_dir = make_folder(
        id_links=[
            link("n=x", identifier, arrival_time)
            for identifier, arrival_time in arrivals
        ],
        id_activity=[
            make_event(event_id, "n=x", time)
            for event_id, time in enumerate(event_times)
        ]
        + [make_event(9, "n=", event_times[1])] * 2,
    )
    latest_id = digest("n::b")
    assert rows(activity.stamp_activity_as_of(spark, input_dir)) == {
        (0, date(2024, 1, 5), digest("n::x"), False, latest_id),
        (1, date(2024, 1, 6), digest("n::b"), True, latest_id),
        (2, date(2024, 1, 31), digest("n::b"), True, latest_id),
        (3, date(2024, 2, 6), digest("n::a"), True, latest_id),
        (4, date(2024, 2, 8), digest("n::b"), True, latest_id),
        (5, None, None, False, latest_id),
        (9, date(2024, 1, 6), None, False, None),
    }


def test_activity_sessions_and_reach_use_resolved_identity(
    spark, make_folder, tmp_path
):
    events = [
        make_event(1, "device=d", "2024-03-01T23:20", 100),
        make_event(2, "login=l", "2024-03-01T23:50"),
        make_event(3, "device=d", "2024-03-02T00:20:01", -30, "app"),
        make_event(4, "cookie=alone", "2024-03-02T08:00", None, "app"),
    ]
    input_dir = make_folder(
        id_links=[link("device=d", "login=l")], id_activity=[*events, events[0]]
    )
    linked_id = digest("device::d")
    unlinked_id = digest("cookie::alone")
    activity.stamp_activity(spark, input_dir, str(tmp_path))
    expected_identities = [(linked_id, True)] * 3 + [(unlinked_id, False)]
    enriched_df = spark.read.parquet(str(tmp_path / "activity"))
    assert rows(enriched_df) == {
        (*row, *identity) for row, identity in zip(events, expected_identities)
    }
    assert rows(activity.identity_sessions(spark, input_dir)) == {
        (linked_id, events[0][4], events[1][4], 2, 2, 100),
        (linked_id, events[2][4], events[2][4], 1, 1, -30),
        (unlinked_id, events[3][4], events[3][4], 1, 1, 0),
    }
    assert rows(activity.daily_reach(spark, input_dir)) == {
        (date(2024, 3, 1), "web", 2, 2, 1, 1),
        (date(2024, 3, 2), "app", 2, 2, 2, 1),
    }


def test_attributes_purchase_to_last_strictly_earlier_touch_within_lookback_window(
    spark, make_folder
):
    events = [
        make_event(1, "device=d", "2024-03-01T10:00", channel="app"),
        make_event(2, "login=l", "2024-03-01T10:00", channel=None),
        make_event(3, "device=d", "2024-03-01T10:00", 5),
        make_event(4, "device=d", "2024-03-01T10:01", -5),
        make_event(5, "device=d", "2024-03-01T10:02", 6),
        make_event(6, "login=l", "2024-03-31T10:00", 7),
        make_event(7, "login=l", "2024-03-31T10:00:00.000001", 8),
        make_event(8, "cookie=alone", "2024-03-02", 9),
        make_event(9, "login=l", None, 10),
    ]
    input_dir = make_folder(
        id_links=[link("device=d", "login=l", "2024-06-30")],
        id_activity=[*events, events[4]],
    )
    assert rows(campaigns.attribute_purchases(spark, input_dir)) == {
        (3, 5, None, None, None),
        (5, 6, 2, None, True),
        (6, 7, 2, None, False),
        (7, 8, None, None, None),
        (8, 9, None, None, None),
    }


def test_audience_suppresses_identities_with_opt_out_or_erasure_on_any_identifier(
    spark, make_folder, tmp_path
):
    people = ["ada", "bo", "cy"]
    claims = [
        link(f"account={name}", identifier)
        for name in people
        for identifier in (f"email={name}", "device=0")
    ]
    claims += [
        link("account=ada", "email=newer", "2024-04-01", "no_opt_out"),
        link("account=dee", "phone=1"),
    ]
    claims += [
        link("email=ada", "device=0", "2024-05-01"),
        link("phone=", "email=bo", label="vip, opt_out "),
    ]
    buyers = [
        "account=ada",
        "email=ada",
        "account=bo",
        "account=cy",
        "account=dee",
        "device=0",
        "account=unknown",
    ]
    input_dir = make_folder(
        id_links=claims,
        id_activity=[
            make_event(event_id, buyer, None, 5)
            for event_id, buyer in enumerate(buyers)
        ]
        * 2,
        id_requests=[
            (1, "erase", "email", "cy", utc_timestamp("2024-01-01")),
            (2, "lookup", "email", "ada", utc_timestamp("2024-01-01")),
        ],
        blocked_ids=[("device", "0", None)],
    )
    assert rows(campaigns.export_audience(spark, input_dir, str(tmp_path))) == {
        ("newer", 2)
    }
    report = spark.read.parquet(str(tmp_path / "report")).first()
    assert report.asDict() == {"delivered": 1, "suppressed": 2, "without_address": 1}


def test_bridge_links_id_translation_and_golden_records_for_two_households(
    spark, make_folder
):
    claims = [
        link("account=ada", "phone=1"),
        link("phone=1", "device=a"),
        link("device=a", "account=ada"),
    ]
    claims += [link("device=a", "account=bo", "2024-04-01")] * 2
    claims += [link("account=bo", "phone=2", "2024-02-01")] * 3 + [
        link("account=bo", "device=b")
    ]
    input_dir = make_folder(id_links=[*claims, link("device=c", "cookie=c")])
    assert rows(structure.bridge_links(spark, input_dir)) == {
        ("account", "bo", "device", "a", 20, 3, 3)
    }
    assert rows(serving.translate_identifiers(spark, input_dir)) == {
        ("a", "1", 2),
        ("b", "2", 2),
        ("c", None, 0),
    }
    assert rows(serving.golden_records(spark, input_dir)) == {
        (
            digest("device::b"),
            "bo",
            "1",
            None,
            None,
            utc_timestamp("2024-02-01"),
            utc_timestamp("2024-04-01"),
            6,
        ),
        (
            digest("cookie::c"),
            None,
            None,
            None,
            None,
            utc_timestamp("2024-03-01"),
            utc_timestamp("2024-03-01"),
            2,
        ),
    }
