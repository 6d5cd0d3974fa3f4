"""Stream payload decoding on small payloads, dirty ones included."""

import json
from datetime import datetime

from timefeat.sources import streams as st


def _records(spark, stream, payloads):
    rows = [(stream, "p", f"{i:021d}", datetime(2024, 7, 1), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, st.RECORD_SCHEMA)


def _txn(**over):
    base = {"user_id": "u1", "transaction_id": "t1", "category": "Home ", "amt": "12.5", "is_fraud": "0", "merchant": "m",
            "merch_lat": "1.5", "merch_long": "-2", "timestamp": "2024-07-01 10:00:00.123456"}
    base.update(over)
    return json.dumps(base).encode()


def test_transaction_payloads(spark):
    # Made-up payloads for the test, including deliberately corrupted ones.
    payloads = [
        _txn(),
        _txn(amt="1e309", is_fraud="true", merch_lat="N/A", merch_long="12,50"),
        _txn(timestamp="2024-07-01T10:00:00Z"),
        _txn(timestamp="07/01/2024 10:00"),
        _txn(amt="", transaction_id=None),
        b'{"user_id": "u1", "amt": "3"',
        b"\xff\xfe\x00garbage",
        b"[1, 2]",
    ]
    dec = st.decode_transactions(_records(spark, "transactions", payloads)).orderBy("sequence_number").collect()
    good = [r for r in dec if r._good]
    assert [int(r.sequence_number) for r in good] == [0, 1, 2, 4]
    first, dirty, iso, blank = good
    assert (first.amt, first.is_fraud, first.category, first.merch_long) == (12.5, 0, "Home ", -2.0)
    assert first.timestamp == datetime(2024, 7, 1, 10, 0, 0, 123456)
    assert (dirty.amt, dirty.is_fraud, dirty.merch_lat, dirty.merch_long) == (None, None, None, None)
    assert iso.timestamp == datetime(2024, 7, 1, 10, 0)
    assert (blank.amt, blank.transaction_id) == (None, None)
    quarantined = st.quarantined(st.decode_transactions(_records(spark, "transactions", payloads))).count()
    assert quarantined == 4


def test_impression_payloads(spark):
    # Made-up payloads for the test.
    base = {c: "1" for c in st.IMPRESSION_TEXT}
    base.update(timestamp="2024-07-01 10:00:00", is_pwa="True", user_uuid="x", content_keyword=" a  b", datestr="2024-07-01")
    rows = [json.dumps(base), json.dumps({**base, "is_pwa": "true", "num_ads_bid": "many"}), json.dumps({**base, "timestamp": "2024-07-01T10:00:00Z"})]
    dec = st.decode_impressions(_records(spark, "ad-impressions-2", [r.encode() for r in rows])).orderBy("sequence_number").collect()
    assert [r._good for r in dec] == [True, True, False]
    assert (dec[0].is_pwa, dec[0].num_ads_bid, dec[0].content_keyword) == (True, 1, " a  b")
    assert (dec[1].is_pwa, dec[1].num_ads_bid) == (None, None)
    assert "datestr" not in st.IMPRESSION_OUTPUT
