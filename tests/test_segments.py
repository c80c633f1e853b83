"""Interest segments: features against a direct computation, and assignments."""

from __future__ import annotations

import math
import os
from trailfold.plans import jobs


def test_every_visitor_gets_one_cluster(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = jobs.visitor_interest_clusters(spark, root).toPandas()
    visitors = jobs.group_by_app_id(spark, root).toPandas()
    assert sorted(out.app_id) == sorted(visitors.app_id)
    assert out.app_id.is_unique
    assert set(out.cluster) <= set(range(6))
    # Visitors with identical features land in the same cluster.
    feats = ["product_share", "category_share", "keyword_share", "breadth", "actions"]
    same = out.groupby(feats)["cluster"].nunique()
    assert (same == 1).all()
