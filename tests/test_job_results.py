"""Jobs over small tables whose expected rows are written out by hand."""

from datetime import date, datetime

import pytest

from twinrows.operators import exact
from twinrows.operators.similarity import TokenIndex
from twinrows.plans import encounters, labs
from twinrows.streaming import jobs as streams

RECORD = (
    "encounter_no string, patient_mrn string, patient_name string, birth_date date, sex string, facility_code string, "
    "attending_id long, admit_ts timestamp_ntz, discharge_ts timestamp_ntz, diagnosis_codes array<string>, billed_amount double, "
    "paid_amount double, claim_status string, updated_at timestamp_ntz, notes string"
)
LAB = (
    "lab_order_id long, encounter_no string, test_code string, result_value double, unit string, "
    "ref_range struct<low:double,high:double>, flags array<string>, collected_ts timestamp_ntz, performed_by string"
)


def record(n, **changes):
    """A made-up encounter; two of them share three of their fifteen values."""
    row = {
        "encounter_no": f"E{n}", "patient_mrn": f"M{n}", "patient_name": f"name {n}", "birth_date": date(1990, 1, n), "sex": "F",
        "facility_code": "F1", "attending_id": 100 + n, "admit_ts": datetime(2024, 1, n), "discharge_ts": datetime(2024, 2, n),
        "diagnosis_codes": [f"D{n}"], "billed_amount": n + 0.5, "paid_amount": n + 0.25, "claim_status": "paid",
        "updated_at": datetime(2024, 3, n), "notes": f"note {n}",
    }
    return tuple((row | changes).values())


def as_text(row):
    return tuple(str(v) if k in (3, 10) else v for k, v in enumerate(row))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    source = [record(1), record(1), record(2), record(3), record(3, notes="note 3b"), record(4)]
    target = [record(1), record(2, claim_status="denied", updated_at=datetime(2024, 4, 2)), record(4, billed_amount="N/A"), record(5, facility_code="F2")]
    spark.createDataFrame(source, RECORD).write.parquet(f"{folder}/source_records.parquet")
    typed_as_text = RECORD.replace("birth_date date", "birth_date string").replace("billed_amount double", "billed_amount string")
    spark.createDataFrame([as_text(r) for r in target], typed_as_text).write.parquet(f"{folder}/target_records.parquet")

    def result(n, value, unit):
        return (n, f"E{n}", f"T{n}", value, unit, (0.1 * n, None), ["H", f"x{n}"], datetime(2024, 5, n), f"tech{n}")

    feed = LAB.replace("result_value double", "result_value string").replace("unit string", "units string") + ", feed_name string"
    spark.createDataFrame([result(1, 1.5, "mg"), result(2, 2.5, "mg"), result(3, 3.5, "g")], LAB).write.parquet(f"{folder}/lab_results_a.parquet")
    spark.createDataFrame(
        [(*result(1, "1.5", "mg"), "f"), (*result(2, "2.75", "kg"), "f"), (*result(7, "7", "l"), None)], feed
    ).write.parquet(f"{folder}/lab_results_b.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_edited_rows_are_matched_one_to_one(spark, tables):
    want = [(1, 1, 13 / 17), (2, 2, 14 / 15)]
    assert rows(encounters.one_to_one_matching(spark, tables)) == want
    assert rows(encounters.best_pairs(spark, tables)) == want


def test_best_scores_of_unmatched_rows(spark, tables):
    found = {(r.side, r.identifier.split("_")[0]): r.best_score for r in encounters.best_match_scores(spark, tables).collect()}
    assert found[("source", "E2")] == found[("target", "E2")] == 13 / 17
    assert found[("source", "E4")] == 14 / 15
    # Shares its sex and, with one row, its status.
    assert found[("target", "E5")] == 2 / 28


def test_sweep_counts_rows_below_each_threshold_without_listing_pairs(spark, tables, monkeypatch):
    monkeypatch.setattr(TokenIndex, "candidate_pairs", None)
    found = {round(r.threshold * 10): (r.only_in_source, r.only_in_target) for r in encounters.threshold_sweep(spark, tables).collect()}
    assert found == {1: (0, 1), **{k: (2, 1) for k in range(2, 8)}, 8: (3, 2), 9: (3, 2), 10: (4, 3)}


def test_only_the_side_asked_for_is_searched(spark, tables, monkeypatch):
    searched, search = [], TokenIndex.partnered
    monkeypatch.setattr(TokenIndex, "partnered", lambda self, side_no, *rest: searched.append(side_no) or search(self, side_no, *rest))
    assert rows(encounters.only_in_target(spark, tables), "encounter_no") == [("E5",)]
    assert searched == [1]


def test_rows_are_left_out_whatever_they_hold(spark):
    kind = "a double, b string, c array<string>"
    have = spark.createDataFrame([(0.0, "x", None), (-0.0, "x", None), (None, None, ["p"]), (None, None, ["p"]), (2.0, None, [])], kind)
    gone = spark.createDataFrame([(-0.0, "x", None), (2.0, None, [])], kind)
    assert rows(encounters.without_rows(have, gone)) == sorted([(0.0, "x", None), (None, None, ["p"])], key=repr)


def test_each_facility_is_reported(spark, tables):
    first = {"mismatched": 2, "only_in_source": 2, "only_in_target": 0, "matched_sample": 2, "duplicates_in_source": 2, "duplicates_in_target": 0}
    want = [("F1", s, n) for s, n in first.items()] + [("F2", s, int(s == "only_in_target")) for s in first]
    assert rows(encounters.reconcile_by_facility(spark, tables)) == sorted(want, key=repr)


def test_similar_source_rows_form_a_group(spark, tables):
    found = encounters.near_duplicate_groups(spark, tables).where("group_size > 1").collect()
    assert {r.identifier[-7:] for r in found} == {"_note 3", "note 3b"}
    assert len({r.group_id for r in found}) == 1 and found[0].group_size == 2


def test_each_record_is_merged_in_its_latest_version(spark, tables):
    got = rows(encounters.consolidated_records(spark, tables), "origin", "encounter_no", "claim_status", "billed_amount", "notes")
    assert got == sorted(
        [
            ("both", "E1", "paid", 1.5, "note 1"),
            ("target", "E2", "denied", 2.5, "note 2"),
            ("source", "E3", "paid", 3.5, "note 3"),
            ("source", "E3", "paid", 3.5, "note 3b"),
            ("source", "E4", "paid", 4.5, "note 4"),
            ("target", "E5", "paid", 5.5, "note 5"),
        ],
        key=repr,
    )


def test_columns_are_profiled_on_both_sides(spark, tables):
    found = {r.column: tuple(r)[1:] for r in encounters.column_profiles(spark, tables).collect()}
    assert len(found) == 15
    assert found["billed_amount"] == (0, 1, 4, 3, "1.5", "1.5", "4.5", "5.5")
    assert found["claim_status"] == (0, 0, 1, 2, "paid", "denied", "paid", "paid")
    assert found["diagnosis_codes"] == (0, 0, 4, 4, "D1", "D1", "D4", "D5")
    assert found["updated_at"][4:] == ("2024-03-01 00:00:00", "2024-03-01 00:00:00", "2024-03-04 00:00:00", "2024-04-02 00:00:00")


def test_an_extract_loads_whole_or_not_at_all(spark, tables, tmp_path):
    got = rows(labs.strict_load(spark, tables, str(tmp_path)))
    assert got == [
        ("lab_results_b", "result_value", 3, 0, True),
        ("target_records", "billed_amount", 4, 1, False),
        ("target_records", "birth_date", 4, 0, False),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/lab_results_b"), "result_value") == [(1.5,), (2.75,), (7.0,)]
    assert not (tmp_path / "target_records").exists()


def test_lab_extracts_by_name_and_by_position(spark, tables):
    want = {"mismatched": 1, "only_in_source": 1, "only_in_target": 1, "matched_sample": 1, "duplicates_in_source": 0, "duplicates_in_target": 0}
    assert {r.section: r.n_rows for r in labs.lab_reconcile(spark, tables).collect()} == want
    changes = sorted(map(tuple, labs.reconcile_by_position(spark, tables).collect()))
    assert [c[0] for c in changes] == list(range(1, 10))
    assert [c for c in changes if c[3]] == [(4, "result_value", "result_value", 1), (5, "unit", "units", 1)]


def test_streams_end_with_the_batch_answers(spark, tables):
    assert rows(streams.stream_only_in_target(spark, tables), "encounter_no") == [("E5",)]
    assert rows(streams.stream_source_missing(spark, tables), "encounter_no") == [("E2",), ("E3",), ("E3",), ("E4",)]
    assert rows(streams.stream_cast_failures(spark, tables)) == [("E4", "billed_amount", "N/A")]
    sections = {r.section: r.n_rows for r in streams.stream_reconcile(spark, tables).collect()}
    assert (sections["mismatched"], sections["only_in_source"], sections["only_in_target"]) == (2, 2, 1)


def test_the_sweep_is_not_joined_on_whole_row_texts(spark, tables):
    plan = encounters.threshold_sweep(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not any("identifier" in line for line in joins)


def test_pairs_of_edited_rows_need_no_row_texts(spark, tables, monkeypatch):
    monkeypatch.setattr(TokenIndex, "named", None)
    assert rows(encounters.best_pairs(spark, tables)) == [(1, 1, 13 / 17), (2, 2, 14 / 15)]
