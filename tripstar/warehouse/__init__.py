"""The Parquet star schema: staging, quarantine, dimensions, facts and audit.

Tables live as Parquet folders under one warehouse root. Staging, quarantine
and facts are partitioned by ``batch_id`` (the delivery's ``file_id``), so a
batch is replaced with a dynamic partition overwrite, cleared with a static
partition overwrite, and read with partition pruning.
"""
