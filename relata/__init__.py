"""relata: club and shop analytics on Spark.

Loading, validating, changing, masking, reporting on and generating two
families of related tables, written with the DataFrame, SQL and Structured
Streaming APIs so that every job scales with the cluster:

* ``relata.sources``   typed table readers, CSV exchange, catalog publishing
* ``relata.functions`` column expressions (masking, text normalisation)
* ``relata.operators`` integrity checks, bulk table changes, key assignment
* ``relata.plans``     club and shop reports, onboarding, synthetic data
* ``relata.streaming`` incremental versions of onboarding and the reports
* ``relata.jobs``      one ``(spark, folder)`` entry point per named job
"""

__all__ = ["functions", "jobs", "operators", "plans", "sources", "streaming"]
