"""strata: a CRM/ERP sales warehouse built as Spark DataFrame jobs.

Raw extracts land in a bronze layer, are cleansed into a silver layer and are
published as a star schema (two dimensions and a sales fact) in a gold layer.
Reports, data-quality checks, delivery ingest and streaming loads are built on
top of those layers.  Every step is a DataFrame transformation, so Catalyst
plans it and the cluster runs it; nothing is collected to the driver.
"""

from strata.session import build_session, checkpoint_root, LOAD_TIME, REPORT_DATE

__all__ = ["build_session", "checkpoint_root", "LOAD_TIME", "REPORT_DATE"]
