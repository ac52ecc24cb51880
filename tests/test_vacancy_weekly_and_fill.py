"""Weekly vacancy backlog against a day-by-day count of open postings, and fill rates
by subject, filled-posting matches and hiring lead times on hand-worked postings.

All organizations and postings below are made up for the test.
"""

from datetime import date, datetime, timedelta

from extract_builder import write_extract
from staffscope.plans import vacancy_reports

AS_OF = date(2025, 3, 12)  # a Wednesday; the last full week ends Sunday 9 March
TS = datetime(2024, 1, 1)

ORGS = [
    (100, "North", "LocalEducationAgency", None, None, TS),
    (101, "Oak", "School", 100, [], TS),
    (102, "Elm", "School", 100, [], TS),
    (200, "South", "LocalEducationAgency", None, None, TS),
    (201, "Ash", "School", 200, [], TS),
]


def posting(org, req, posted, removed, ts=TS):
    return (org, req, 20, "Teacher", posted, removed, None, [], ts)


POSTINGS = [
    posting(101, "A", date(2024, 7, 28), None),                    # posted on a Sunday, still open
    posting(101, "B", date(2024, 8, 5), date(2024, 8, 11)),        # removed on the Sunday it would count
    posting(101, "C", date(2024, 8, 5), date(2024, 8, 12)),        # open at the end of one week
    posting(102, "D", date(2024, 9, 1), date(2024, 8, 1)),         # removed before it was posted
    posting(102, "E", None, None),                                 # never posted
    posting(102, "F", date(2025, 3, 10), None),                    # posted after the last week end
    posting(201, "G", date(2024, 12, 30), date(2025, 2, 3)),       # across the year end
    posting(999, "H", date(2025, 1, 6), None),                     # organization unknown
    # An older version of A, superseded by the row above.
    posting(101, "A", date(2024, 7, 1), date(2024, 7, 2), ts=datetime(2023, 1, 1)),
]

LEA = {101: (100, "North"), 102: (100, "North"), 201: (200, "South"), 999: (None, None)}


def brute_force():
    current = {}
    for p in POSTINGS:
        key = (p[0], p[1])
        if key not in current or p[8] > current[key][8]:
            current[key] = p
    last = AS_OF - timedelta(days=(AS_OF.isoweekday() % 7))
    counts = {}
    for p in current.values():
        if p[4] is None:
            continue
        day = p[4]
        while day <= last:
            if day.isoweekday() == 7 and (p[5] is None or p[5] > day):
                lea = LEA[p[0]]
                counts[(lea, day)] = counts.get((lea, day), 0) + 1
            day += timedelta(days=1)
    out = set()
    for lea in {k[0] for k in counts}:
        weeks = sorted(d for (le, d) in counts if le == lea)
        day = weeks[0]
        while day <= last:
            year = day.year - (1 if day.month < 8 else 0)
            out.add((lea[0], lea[1], year, day, counts.get((lea, day), 0)))
            day += timedelta(days=7)
    return out


def test_backlog_matches_day_by_day_count(spark, tmp_path):
    folder = write_extract(spark, str(tmp_path / "extract"), edorg=ORGS, open_position=POSTINGS)
    got = {tuple(r) for r in vacancy_reports.build_vacancy_backlog_by_week(
        vacancy_reports.Context(spark, folder, AS_OF)).collect()}
    want = brute_force()
    assert got == want
    north = sorted((r[3], r[4]) for r in want if r[0] == 100)
    assert north[0] == (date(2024, 7, 28), 1)
    assert (date(2024, 8, 11), 2) in north  # C is open at the end of that week, B is not
    assert (date(2024, 8, 18), 1) in north


def test_fill_rate_by_subject(spark, tmp_path):
    descriptors = [
        (30, "uri://x/AcademicSubjectDescriptor", "Mathematics", "Mathematics", "Mathematics"),
        (31, "uri://x/AcademicSubjectDescriptor", "Science", "Science", "Science"),
        (50, "uri://x/PostingResultDescriptor", "Filled", "Filled", "Filled"),
        (51, "uri://x/PostingResultDescriptor", "Cancelled", "Cancelled", "Cancelled"),
    ]

    def post(req, posted, removed, result, subjects):
        return (101, req, 20, "Teacher", posted, removed, result, subjects, TS)

    postings = [
        post("A", date(2024, 8, 5), date(2024, 8, 15), 50, [30, 31]),   # filled in 10 days, two subjects
        post("B", date(2024, 9, 1), date(2024, 9, 21), 50, [30, 30]),   # subject listed twice, 20 days
        post("C", date(2024, 9, 1), None, None, [30]),                  # still open
        post("D", date(2024, 10, 1), date(2024, 9, 1), 50, [30]),       # filled, removal before posting
        post("E", date(2025, 7, 31), date(2025, 8, 10), 51, []),        # cancelled, no subject
        post("F", None, None, 50, [31]),                                # never posted
        post("G", date(2024, 8, 1), date(2024, 8, 2), 50, [99]),        # unknown subject code
    ]
    folder = write_extract(spark, str(tmp_path / "extract"), descriptor=descriptors, edorg=ORGS,
                           open_position=postings)
    got = {tuple(r) for r in vacancy_reports.build_vacancy_fill_rate_by_subject(
        vacancy_reports.Context(spark, folder, AS_OF)).collect()}
    assert got == {
        ("Mathematics", 2024, 4, 3, 0.75, 15.0),
        ("Science", 2024, 1, 1, 1.0, 10.0),
        ("None", 2024, 2, 1, 0.5, 1.0),
    }


def test_fill_matches_and_lead_times(spark, tmp_path):
    descriptors = [
        (20, "uri://x/StaffClassificationDescriptor", "Teacher", "Teacher", "Teacher"),
        (21, "uri://x/StaffClassificationDescriptor", "Aide", "Aide", "Aide"),
        (50, "uri://x/PostingResultDescriptor", "Filled", "Filled", "Filled"),
    ]

    def post(req, cls, posted, removed, result=50):
        return (101, req, cls, "Teacher", posted, removed, result, [], TS)

    def start(staff, cls, begin):
        return (staff, 101, cls, begin, None, "Teacher", TS)

    postings = [
        post("A", 20, date(2024, 8, 1), date(2024, 8, 20)),    # two starts on 8 Aug; smaller id wins
        post("B", 20, date(2024, 10, 1), date(2024, 10, 5)),   # first start 60 days after removal
        post("C", 20, date(2025, 1, 1), date(2025, 1, 5)),     # first start 61 days after removal
        post("D", 21, date(2024, 8, 1), date(2024, 8, 20)),    # aide posting, aide start
        post("E", 20, date(2024, 8, 1), date(2024, 8, 20), result=None),  # not filled
    ]
    assignments = [
        start(7, 20, date(2024, 7, 30)),    # before every posting
        start(9, 20, date(2024, 8, 8)), start(8, 20, date(2024, 8, 8)),
        start(10, 20, date(2024, 12, 4)),   # for B: 60 days after 5 Oct
        start(11, 20, date(2025, 3, 7)),    # for C: 61 days after 5 Jan
        start(12, 21, date(2024, 9, 1)),
    ]
    folder = write_extract(spark, str(tmp_path / "extract"), descriptor=descriptors, edorg=ORGS,
                           open_position=postings, staff_assignment=assignments)
    ctx = vacancy_reports.Context(spark, folder, AS_OF)
    matches = {r["RequisitionNumber"]: (r["StaffUSI"], r["DaysToStart"])
               for r in vacancy_reports.build_vacancy_fill_match(ctx).collect()}
    assert matches == {"A": (8, 7), "B": (10, 64), "C": (None, None), "D": (12, 31)}
    lead = {r["AssignmentType"]: tuple(r)[4:] for r in vacancy_reports.build_hiring_lead_time(ctx).collect()}
    assert lead == {"Teacher": (3, 2, 35.5, 7, 64), "Aide": (1, 1, 31.0, 31, 31)}
