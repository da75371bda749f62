"""Properties over generated inputs: encoding round trips, pages, trims."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import rules
from ticklake.operators import records

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

tickers = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=0, max_size=6)
ticks = st.lists(
    st.tuples(
        tickers,
        st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
        st.integers(min_value=-(2**31), max_value=2**31 - 1),
        st.floats(min_value=0, max_value=4e9, allow_nan=False),
    ),
    min_size=1,
    max_size=12,
)


@SETTINGS
@given(ticks)
def test_encoding_round_trips(spark, rows):
    df = spark.createDataFrame(
        [(0, i, *r) for i, r in enumerate(rows)],
        "partition int, offset long, ticker string, price double, volume int, created_at double",
    )
    encoded = records.encode_ticks(df)
    wire = encoded.selectExpr("key", "value", "'t' as topic", "partition", "offset", "timestamp'2024-01-01 00:00:00' as timestamp", "0 as timestampType")
    back = {r.offset: (r.reason, r.ticker, r.price, r.volume, r.created_at) for r in records.validate(wire, live=True).collect()}
    for i, (t, p, v, c) in enumerate(rows):
        assert back[i] == (None, t, p, v, c)
        value = [r.value for r in encoded.collect() if r.offset == i][0]
        assert rules.classify(bytes(value), live=True) == (None, t, p, v, c)


# Logs made up for the test: arrival times in ms and sequence numbers per key.
logs_strategy = st.lists(
    st.tuples(st.sampled_from(["stock:A", "stock:B", "stock:C"]), st.integers(0, 3_000_000), st.integers(0, 3)),
    min_size=0,
    max_size=40,
    unique_by=lambda r: (r[0], r[1], r[2]),
)


# Payloads made up for the test: random values of every JSON type in the tick fields.
json_scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**63), max_value=2**63),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(max_size=5),
)
json_values = st.one_of(json_scalars, st.lists(json_scalars, max_size=2), st.dictionaries(st.text(max_size=3), json_scalars, max_size=2))


@st.composite
def payloads(draw):
    import json as _json

    doc = {}
    for name in ("ticker", "price", "volume", "created_at"):
        if draw(st.booleans()) or draw(st.booleans()):
            doc[name] = draw(json_values)
    if draw(st.booleans()):
        doc[draw(st.text(max_size=4))] = draw(json_values)
    text = _json.dumps(doc)
    if draw(st.booleans()):
        text = draw(st.sampled_from([" ", "\n", "\t "])) + text
    if draw(st.booleans()):
        text = text + draw(st.sampled_from([" junk", "}", " {}", "\n[1]"]))
    return text.encode("utf-8")
