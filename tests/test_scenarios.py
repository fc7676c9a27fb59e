"""The four detector scenarios, with every verdict column checked."""

from botsieve import detect_bots, profile_ips
from tests.helpers import at, by_ip, interactions

A, B, C = "172.10.0.0", "172.20.0.0", "172.15.0.0"


def verdict(ratio_flag, req_flag, cat_flag, ratio, requests, categories, ip):
    return {
        "ip": ip,
        "high_click_ratio": ratio_flag,
        "too_many_requests": req_flag,
        "too_many_categories": cat_flag,
        "click_view_ratio": ratio,
        "request_count": requests,
        "category_count": categories,
    }


def test_no_bot(spark):
    rows = [
        (at(12, 15), 1001, A, "view"), (at(12, 15), 1001, A, "view"), (at(12, 15), 1002, A, "click"),
        (at(12, 10), 1003, B, "view"), (at(12, 15), 1002, B, "click"), (at(12, 15), 1003, B, "click"),
        (at(12, 10), 1000, C, "view"),
    ]
    df = interactions(spark, rows)
    assert detect_bots(df).count() == 0
    prof = by_ip(profile_ips(df))
    assert prof[A] == verdict(False, False, False, 0.5, 3, 2, A)
    assert prof[B] == verdict(False, False, False, 2.0, 3, 2, B)
    assert prof[C] == verdict(False, False, False, 0.0, 1, 1, C)


def test_bot_for_categories(spark):
    rows = [
        (at(12, 10), 1000, A, "view"), (at(12, 15), 1001, A, "view"), (at(12, 15), 1002, A, "view"),
        (at(12, 15), 1003, A, "click"), (at(12, 15), 1004, A, "click"), (at(12, 15), 1006, A, "click"),
        (at(12, 10), 1005, B, "view"),
    ]
    got = by_ip(detect_bots(interactions(spark, rows)))
    assert got == {A: verdict(False, False, True, 1.0, 6, 6, A)}


def test_bot_for_click_view_ratio(spark):
    rows = [
        (at(12, 10), 1000, A, "view"), (at(12, 10), 1000, A, "click"),
        (at(12, 15), 1000, A, "click"), (at(12, 15), 1000, A, "click"), (at(12, 15), 1000, A, "click"),
        (at(12, 10), 1000, B, "view"), (at(12, 15), 1000, B, "click"),
    ]
    got = by_ip(detect_bots(interactions(spark, rows)))
    assert got == {A: verdict(True, False, False, 4.0, 5, 1, A)}


def test_bot_for_request_rate(spark):
    rows = [(at(12, 10), 1000, A, "view")] * 1001 + [
        (at(12, 20), 1001, A, "click"), (at(12, 10), 1002, B, "view"), (at(12, 20), 1003, B, "click"),
    ]
    got = by_ip(detect_bots(interactions(spark, rows)))
    assert got == {A: verdict(False, True, False, 0.0, 1002, 2, A)}


def test_window_is_not_part_of_the_key(spark):
    # Six categories spread over five minutes are one group, not six 10-second windows.
    rows = [(at(12, m), 1000 + m, A, "view") for m in range(6)]
    assert by_ip(detect_bots(interactions(spark, rows)))[A]["category_count"] == 6
