from tidemart.sources.submissions import judge_submissions, parse_payloads

# made-up intake payload fields for the tests
FIELDS = ('"transaction_id": "WEB1", "event_date": "2024-01-15", "store_id": "S1", "region": "North", '
          '"customer_id": "C1", "product_id": "P1", "product_name": "Mug", "category": "Kitchen", '
          '"unit_price": 10.0, "discount_pct": 10, "discount_amount": 1.0, "total_amount": 9.0, '
          '"payment_method": "Cash"')


def _payload(quantity: str, **over) -> str:
    body = "{" + FIELDS + f', "quantity": {quantity}' + "}"
    for k, v in over.items():
        body = body.replace(f'"{k}": "{_val(k)}"', f'"{k}": {v}')
    return body


def _val(k):
    return {"region": "North", "transaction_id": "WEB1", "store_id": "S1"}[k]


def test_numbers_and_strings(spark):
    rows = [(1, _payload("2")), (2, _payload("2.0")), (3, _payload('"2"')), (4, _payload("2.5")),
            (5, _payload("2", store_id="17")), (6, "[]"), (7, "null"), (8, '{"transaction_id": "T'),
            (9, _payload("2").replace("Mug", "Caf\\u00e9"))]
    df = spark.createDataFrame(rows, "record_id long, payload string")
    got = {r.record_id: r for r in parse_payloads(df).collect()}
    assert [got[i].quantity for i in (1, 2, 3, 4)] == [2, 2, 2, None]
    assert got[5].store_id is None and got[1].store_id == "S1"
    assert [got[i].is_object for i in (6, 7, 8)] == [False, False, False]
    assert got[9].product_name == "Café"


def test_record_contract_examples(spark):
    rows = [
        (1, _payload("2")),
        (2, _payload("2").replace('"transaction_id": "WEB1", ', "")),
        (3, _payload("2", region='"Atlantis"')),
        (4, _payload("0")),
        (5, "not json"),
        (6, _payload("2").replace('"discount_pct": 10', '"discount_pct": 150')),
        (7, _payload("2", region='" East"')),
    ]
    df = spark.createDataFrame(rows, "record_id long, payload string")
    got = {r.record_id: r for r in judge_submissions(df).collect()}
    assert got[1].accepted and got[1].reasons == []
    assert got[2].reasons == ["transaction_id"]
    assert got[3].reasons == ["region"]
    assert got[4].reasons == ["quantity"]
    assert got[5].reasons == ["payload"]
    assert got[6].reasons == ["discount_pct"]
    assert got[7].reasons == ["region"]


def test_one_object_means_one(spark):
    """Bodies made up for this test."""
    whole = '{"region": "East", "unit_price": 2.5}'
    bodies = {
        whole: True, f" {whole}\n": True, "{}": True, whole + " trailing": False, whole + whole: False, f"{whole}, {whole}": False,
        whole + "]": False, whole + "}": False, f"[{whole}]": False, "null": False, "": False, whole[:-1]: False, whole[:9]: False,
        '{"region": "East", "region": "West"}': False,
    }
    df = spark.createDataFrame([(i, body) for i, body in enumerate(bodies)], "record_id long, payload string")
    found = {r.record_id: r for r in parse_payloads(df).collect()}
    assert [found[i].is_object for i in range(len(bodies))] == list(bodies.values())
    assert (found[0].region, found[0].unit_price) == ("East", 2.5) and found[3].region is None


def test_endless_amounts_are_null(spark):
    df = spark.createDataFrame([(1, '{"unit_price": 1e400, "total_amount": 1e300}')], "record_id long, payload string")
    found = parse_payloads(df).first()
    assert found.unit_price is None and found.total_amount == 1e300
