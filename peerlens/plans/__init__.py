"""Multi-step jobs: loading and dumping the dataset, audits, command logs.

``peerlens.plans.jobs`` holds one ready-made job per report or rule, each a
function of (spark, folder of Parquet tables).
"""
