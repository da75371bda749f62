import hashlib
import random
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ticklake.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def expected(text):
    out = []
    for no, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}
            if ok[kind]:
                out.append((m.start(), no, kind, m.end()))
    return sorted(out)


def run(spark, texts):
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    return {r.doc_id: r for r in pd.personal_data(frame).collect()}


def check(got, texts):
    for i, text in enumerate(texts):
        want = expected(text)
        listed = ",".join(f"{k}:{a}:{b}" for a, _, k, b in want)
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), (text, listed, got[i].spans)
        assert [got[i][f"n_{k}"] for k in PLAIN] == [sum(w[2] == k for w in want) for k in PLAIN]
        assert set(listed.split(",")) - {""} <= set(got[i].spans.split(","))


def test_base_spans_follow_the_patterns(spark):
    # Made-up addresses and numbers; the card numbers only pass or fail the checksum.
    texts = [
        None, "", "🙂 a.b@c-d.ex.org_x@y.zz and a@b@c.de", "1.2.3.4.5.6.7.8 256.1.1.1 000255.0.0.1", "4111 1111 1111 1111 4111-1111-1111-1112",
        "+1 (017) 555-7713, +12-34+1 2345678901", "9" * 30000, "a" * 30000 + "@x.yy", "a@b." * 3000, "é4111111111111111é", "+1" + "-" * 9000,
    ]
    check(run(spark, texts), texts)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(alphabet="a1.@+- 45(é%_", max_size=60), min_size=150, max_size=150))
def test_random_texts(spark, texts):
    check(run(spark, texts), texts)


def test_context_finds_identifiers_with_a_wrong_digit(spark):
    # Made-up numbers: twenty pass the card checksum, one does not.
    valid = [n for n in map(str, range(4000000000000000, 4000000000000300)) if luhn(n)][:20]
    wrong = "4000000000009999"
    texts = [f"card {n} paid" for n in valid] + [f"card {wrong} paid", "part 12345678 fits", "in 2024-01-02 it rained"]
    got = run(spark, texts)
    assert not luhn(wrong) and got[20].spans == "id:5:21" and got[20].n_card == 0
    assert got[21].spans == "" and got[22].spans == ""


def test_repeated_ids_and_empty_table(spark):
    frame = spark.createDataFrame([(1, "a@b.cc"), (1, "a@b.cc"), (None, "x")], "doc_id long, text string")
    assert sorted(r.n_email for r in pd.personal_data(frame).collect()) == [0, 1, 1]
    assert pd.personal_data(frame.where(F.lit(False))).count() == 0


def test_context_finds_identifiers_in_groups(spark):
    # Made-up numbers and addresses; the last card has a wrong digit.
    valid = [n for n in map(str, range(4000000000000000, 4000000000000300)) if luhn(n)][:20]
    spaced = lambda n: " ".join(n[i : i + 4] for i in range(0, 16, 4))
    seeds = [f"card {spaced(n)} paid" for n in valid] + [f"please contact user{i}@example.org" for i in range(20)]
    texts = ["paid with 4111 1111 1111 1112 today", "please contact 020 7946 0958 now", "please contact (555) 123 4567 now", "we sold 1200 450 times"]
    got = run(spark, seeds + texts)
    assert [got[len(seeds) + i].spans for i in range(4)] == ["id:10:29", "id:15:28", "id:15:29", ""]


def test_a_text_of_many_addresses_takes_time_in_proportion(spark):
    # Made-up addresses.
    text = " ".join(f"10.{i // 65536 % 256}.{i // 256 % 256}.{i % 256}" for i in range(100_000))
    started = time.monotonic()
    got = run(spark, [text, text + " +1 (017) 555-7713"])
    assert (got[0].n_ip, got[1].n_ip, got[1].n_phone) == (100_000, 100_000, 1)
    assert time.monotonic() - started < 60


def planted(generator):
    """Made-up texts with made-up identifiers: (text, places of identifiers)."""
    words = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "rt", "ss", "l")]
    digit, letter = lambda n: "".join(generator.choices("0123456789", k=n)), lambda n: "".join(generator.choices("abcdefghijkmnopqrstuvwxyz", k=n))
    secret = lambda: "".join(generator.choices("0123456789abcdef", k=40))

    def card():
        """One in five is mistyped and fails the checksum."""
        start = "4000" + digit(11)
        last = next(d for d in "0123456789" if luhn(start + d))
        return start + (last if generator.random() < 0.8 else str((int(last) + 1) % 10))

    kinds = [
        lambda: ('token = "', secret(), '"'),
        lambda: ('token = "', letter(4) + digit(4), '"'),
        lambda: ("api key: ", "AK" + "".join(generator.choices("ABCDEFGH0123456789", k=22)), "."),
        lambda: ("api key: ", f"{letter(3)}-{digit(3)}-{letter(3)}", "."),
        lambda: ("card number ", card(), " "),
        lambda: ("login ", generator.choice([f"{letter(5)}{digit(3)}@example.org", f"{letter(6)}_{digit(3)}"]), " "),
    ]
    harmless = [lambda: f"in {generator.randrange(1900, 2030)}", lambda: f"part {digit(7)} fits", lambda: f"on 2024-0{generator.randrange(1, 9)}-1{digit(1)}", lambda: f"version {digit(1)}.{digit(2)}.{digit(2)}"]
    for _ in range(400):
        text, places = "", []
        for _ in range(6):
            text += " ".join(generator.choices(words, k=8)) + " "
            if generator.random() < 0.3:
                before, value, after = generator.choice(kinds)()
                text += before
                places.append((len(text), len(text) + len(value)))
                text += value + after
            elif generator.random() < 0.3:
                text += generator.choice(harmless)() + " "
        yield text, places


def test_recall_and_precision_on_planted_identifiers(spark):
    cases = list(planted(random.Random(3)))
    got = run(spark, [text for text, _ in cases])
    found = right = 0
    for i, (_, places) in enumerate(cases):
        spans = [tuple(map(int, s.split(":")[1:])) for s in got[i].spans.split(",") if s]
        covers = lambda span, place: span[0] <= place[0] and place[1] <= span[1]
        found += sum(any(covers(s, p) for s in spans) for p in places)
        right += sum(any(s[0] < p[1] and p[0] < s[1] for p in places) for s in spans)
    planted_count, reported = sum(len(p) for _, p in cases), sum(r.spans.count(",") + 1 for r in got.values() if r.spans)
    print(f"found {found} of {planted_count}, {right} of {reported} reported are right")
    assert found >= 0.9 * planted_count, (found, planted_count)
    assert right >= 0.9 * reported, (right, reported)
