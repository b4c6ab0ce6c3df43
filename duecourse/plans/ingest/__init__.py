"""Ingest the raw tables into the cluster without cleaning them.

The output folder of either job can be used as the source folder for all other jobs.
"""
