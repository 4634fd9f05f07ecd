"""Report windows and calendar."""
import datetime

from fixtures import requests_frame
from usagelens.operators.report import report_calendar, report_windows

D = datetime.date
CASES = [
    # (year, month, start, trimester months, trimester label start, year label start,
    #  label end, ndays, ndaysTrimester, ndaysYear)
    (2025, 1, None, [1], "01/01/2025", "01/01/2025", "31/01/2025", 31, 31, 31),
    (2024, 2, None, [1, 2], "01/01/2024", "01/01/2024", "29/02/2024", 29, 60, 60),
    (2025, 3, D(2025, 1, 15), [1, 2, 3], "15/01/2025", "15/01/2025", "31/03/2025", 31, 90, 76),
    (2025, 4, None, [2, 3, 4], "01/02/2025", "01/01/2025", "30/04/2025", 30, 89, 120),
    (2025, 12, D(2025, 7, 1), [10, 11, 12], "01/10/2025", "01/07/2025", "31/12/2025", 31, 92, 184),
]


def test_calendar_cases(spark):
    requests = requests_frame(spark, [(i, c[0], c[1], c[2]) for i, c in enumerate(CASES)])
    cal = {(r.request_id, r.window): r for r in report_calendar(requests).collect()}
    for i, (y, m, _, _, tri_start, year_start, end, nd, nd_tri, nd_year) in enumerate(CASES):
        month = cal[(i, "month")]
        assert month.label == f"01/{m:02d}/{y} - {end}"
        assert (month.ndays, month.hours) == (nd, nd * 24)
        assert cal[(i, "trimester")].label == f"{tri_start} - {end}"
        assert cal[(i, "trimester")].ndays == nd_tri
        assert cal[(i, "year")].label == f"{year_start} - {end}"
        assert cal[(i, "year")].ndays == nd_year
        assert cal[(i, "year")].window_end.strftime("%d/%m/%Y") == end


def test_windows_cases(spark):
    requests = requests_frame(spark, [(i, c[0], c[1], c[2]) for i, c in enumerate(CASES)])
    months = {}
    for r in report_windows(requests).collect():
        months.setdefault((r.request_id, r.window), []).append((r.month_no, r.month_token))
    for i, case in enumerate(CASES):
        m = case[1]
        assert sorted(months[(i, "month")]) == [(m, _token(m))]
        assert [x for x, _ in sorted(months[(i, "trimester")])] == case[3]
        assert [x for x, _ in sorted(months[(i, "year")])] == list(range(1, m + 1))


def test_january_windows_are_equal(spark):
    requests = requests_frame(spark, [(1, 2025, 1, None)])
    got = {}
    for r in report_windows(requests).collect():
        got.setdefault(r.window, []).append(r.month_no)
    assert got["month"] == got["trimester"] == got["year"] == [1]


def _token(m):
    return ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dec"][m - 1]


def test_default_request_is_the_previous_month(spark):
    from usagelens.operators.report import default_request
    jan = default_request(spark, today=D(2026, 1, 9)).first()
    assert (jan.year, jan.month, jan.start) == (2025, 12, None)
    may = default_request(spark, today=D(2025, 5, 31)).first()
    assert (may.year, may.month) == (2025, 4)
    given = default_request(spark, today=D(2025, 5, 31), month=2, year=2024).first()
    assert (given.year, given.month) == (2024, 2)
