"""One-to-one filling of postings against textbook deferred acceptance. All rows are made up for the test."""

from datetime import date, datetime, timedelta
from random import Random

from extract_builder import write_extract
from staffscope.plans.one_to_one_fills import one_to_one_fill_match

TS = datetime(2024, 1, 1)
START = date(2023, 1, 1)


def deferred_acceptance(postings, assignments):
    """Postings propose in turn; an assignment keeps the proposal it likes best."""
    def liked(a, p):
        return abs((a[3] - p[5]).days), p[4], p[1]

    choices = {p: sorted((a for a in assignments if a[1:3] == (p[0], p[2]) and p[4] <= a[3] <= p[5] + timedelta(days=60)),
                         key=lambda a: (a[3], a[0])) for p in postings}
    held, free = {}, list(postings)
    while free:
        p = free.pop()
        if not choices[p]:
            continue
        a = choices[p].pop(0)
        loser = max((q for q in (held.get(a), p) if q), key=lambda q: liked(a, q)) if a in held else None
        if loser != p:
            held[a] = p
        if loser:
            free.append(loser)
    return {p: a for a, p in held.items()}


def test_matching_equals_deferred_acceptance(spark, tmp_path):
    pick = Random(11)
    postings = [(pick.choice([1, 1, 1, 2]), f"R{n}" if n % 9 else f"ü{n}", pick.choice([20, 20, 21]), "Post",
                 posted := START + timedelta(days=pick.randrange(60)), posted + timedelta(days=2 * pick.randrange(-1, 20)), 30, None, TS)
                for n in range(300)]
    postings += [(1, "open", 20, "Post", START, None, 30, None, TS), (1, "cancelled", 20, "Post", START, START, 31, None, TS)]
    assignments = sorted({(pick.randrange(90), pick.choice([1, 1, 2, 3]), pick.choice([20, 21]), START + timedelta(days=pick.randrange(0, 160, 4)))
                          for _ in range(260)})
    folder = write_extract(spark, str(tmp_path), descriptor=[(30, "x", "Filled", "F", "F"), (31, "x", "Cancelled", "C", "C")],
                           open_position=postings, staff_assignment=[(*a, None, "Job", TS) for a in assignments])
    filled = [tuple(p[:6]) for p in postings if p[5] and p[6] == 30]
    expected = deferred_acceptance(filled, assignments)
    found = one_to_one_fill_match(spark, folder).collect()
    assert len(found) == len(filled) and 100 < len(expected) < len(filled)
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == {
        (p[0], p[1]): (p[4], p[5], *((a[0], a[3], (a[3] - p[4]).days) if (a := expected.get(p)) else (None,) * 3)) for p in filled}


def test_nothing_to_match(spark, tmp_path):
    assert one_to_one_fill_match(spark, write_extract(spark, str(tmp_path))).collect() == []
