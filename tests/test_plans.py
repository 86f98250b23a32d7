"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

import pytest

from ratewise.plans import model, reviews


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_clean_scan_reads_four_columns_and_pushes_null_checks(spark, sf_dir):
    plan = plan_of(reviews.product_rating_summary(spark, sf_dir))
    assert "ReadSchema: struct<product_id:string,user_id:string,score:string,time:string>" in plan
    assert "IsNotNull(user_id)" in plan and "IsNotNull(score)" in plan


def test_cross_posts_shuffle_no_texts(spark, sf_dir):
    lines = plan_of(reviews.cross_posted_reviews(spark, sf_dir)).split("Exchange\n")[1:]
    assert lines and not any("text#" in part.split("\n")[0] for part in lines)
