"""Threads and counts kept between batches equal the batch jobs after every delivery."""

import random

import pytest

from threadline.operators import threads as th
from threadline.sources.tables import TWEETS
from threadline.streaming.jobs import hourly_brand_volume
from threadline.streaming.volume import HourlyVolume

BRAND = th.DEFAULT_BRAND


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _message(pos, tweet_id, parent, author, text="my laptop shows no picture", hour=3):
    created = f"Mon Feb 02 {hour:02d}:00:04 +0000 2026"
    return (tweet_id, author, author != BRAND and author != "OtherHelp", created, text, None, parent, pos)


def _deliveries():
    """Made-up messages: late roots, reply cycles, copies with another parent, author or text, and rows without an id."""
    named = [
        # A reply waits for its root 10; 20 and 21 answer each other, and 22 answers 21.
        [_message(0, 11, 10, BRAND), _message(1, 20, 21, "7"), _message(2, 21, 20, "8"), _message(3, 22, 21, BRAND),
         _message(4, 30, None, "9"), _message(5, 31, 30, BRAND), _message(6, None, 30, BRAND)],
        # The root arrives and itself answers the missing 5; a copy of 20 ends the cycle.
        [_message(7, 10, 5, "7"), _message(8, 20, None, "7"), _message(9, 32, 31, "9")],
        # 5 arrives; 31 moves to it; 30 loses its only brand reply; an older copy of 10 changes nothing.
        [_message(12, 5, None, "6"), _message(13, 31, 5, BRAND, "sent twice"), _message(-1, 10, None, "1")],
        # 31 turns out to be another brand's, at another hour, and 5 gets a text too short for a case.
        [_message(14, 31, 5, "OtherHelp", hour=4), _message(15, 5, None, "6", "hi")],
    ]
    draw = random.Random(5)
    authors = ["1", "2", BRAND, BRAND, "OtherHelp", None]
    for batch in range(2):
        named.append(
            [
                _message(100 * (batch + 1) + i, draw.randrange(100, 140), draw.choice([None, *range(100, 140)]), draw.choice(authors), hour=i % 3)
                for i in range(40)
            ]
        )
    return named


@pytest.fixture(scope="module")
def deliveries(spark):
    return [spark.createDataFrame(rows, TWEETS) for rows in _deliveries()]


def test_volume_equals_a_full_count_after_every_delivery(spark, deliveries, tmp_path):
    volume = HourlyVolume(spark, str(tmp_path), ids_per_folder=8)
    so_far = spark.createDataFrame([], TWEETS)
    for batch_id, batch in enumerate(deliveries):
        volume.add(batch, batch_id)
        if batch_id == 1:
            volume.add(batch, batch_id)
        so_far = so_far.unionByName(batch)
        assert _rows(volume.counts()) == _rows(hourly_brand_volume(so_far)), batch_id
