from datetime import date

from playmart.quality.delivery_checks import check_daily_volumes
from playmart.schemas import DELIVERED_EVENTS
from tests.support import make_df, make_play_event, collect_tuples


def test_flags_every_day_of_long_outage_as_missing(spark):
    volumes = {1: 50, 2: 50, 3: 50, 4: 20, 5: 50, 6: 101, 7: 50, 20: 1, 21: 1}
    events = [
        make_play_event(1, file_date=date(2024, 11, d))
        for d, n in volumes.items()
        for _ in range(n)
    ]
    daily_results = sorted(
        collect_tuples(check_daily_volumes(make_df(spark, DELIVERED_EVENTS, events)))
    )
    assert [row[0].day for row in daily_results] == list(range(1, 22))
    assert [row[-1] for row in daily_results] == [
        *["no_baseline", "ok", "ok", "low", "ok", "high", "ok"],
        *["missing"] * 12,
        *["no_baseline", "ok"],
    ]
