"""The survival of new routes, worked out again from each route's first and last day."""

from collections import Counter, defaultdict

from skyroute.operators import feeds as fd
from skyroute.plans import feed_jobs


def test_survival_follows_from_the_lifetimes(spark, sf0001):
    fetches, lines = feed_jobs.load_feeds(spark, sf0001)
    days = defaultdict(list)
    for r in fd.used_route_files(fetches, fd.file_checks(fetches, lines)).collect():
        days[r.mirror].append(r.scheduled_for)
    ended, served = Counter(), Counter()
    for r in feed_jobs.route_lifetimes(spark, sf0001).collect():
        if r.first_seen > min(days[r.mirror]):
            later = [d for d in days[r.mirror] if d > r.last_seen]
            (ended if later else served)[(min(later, default=r.last_seen) - r.first_seen).days] += 1
    expected, alive = [], 1.0
    for age in sorted(ended):
        at_risk = sum(n for found in (ended, served) for a, n in found.items() if a >= age)
        alive *= 1 - ended[age] / at_risk
        expected.append((age, at_risk, ended[age], round(alive, 9)))
    got = feed_jobs.route_survival(spark, sf0001).collect()
    assert sorted((r.age_days, r.at_risk, r.ended, round(r.survival, 9)) for r in got) == expected and expected
