import pytest

from tidewater.plans import chat, goods, sensors

from .oracle import assert_same, duck

CASES = [
    (chat.word_count, chat.WORD_COUNT_SQL),
    (chat.sender_top_words, chat.SENDER_TOP_WORDS_SQL),
    (chat.keyword_intercept, chat.KEYWORD_INTERCEPT_SQL),
    (sensors.sensor_feed_decode, sensors.SENSOR_FEED_DECODE_SQL),
    (sensors.sensor_running_max, sensors.SENSOR_RUNNING_MAX_SQL),
    (sensors.sensor_running_min_latest, sensors.SENSOR_RUNNING_MIN_LATEST_SQL),
    (sensors.sensor_daily_stats, sensors.SENSOR_DAILY_STATS_SQL),
    (goods.goods_running_quantity, goods.GOODS_RUNNING_QUANTITY_SQL),
    (goods.order_goods_window_join, goods.ORDER_GOODS_WINDOW_JOIN_SQL),
    (goods.order_goods_interval_join, goods.ORDER_GOODS_INTERVAL_JOIN_SQL),
    (goods.goods_order_coverage, goods.GOODS_ORDER_COVERAGE_SQL),
    (goods.goods_messages, goods.GOODS_MESSAGES_SQL),
    (sensors.sensor_late_readings, sensors.SENSOR_LATE_READINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(d), sql)
