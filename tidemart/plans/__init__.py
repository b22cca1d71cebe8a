"""Jobs: operators composed with reads and table writes.

``tidemart.plans.jobs`` holds the pipeline steps that a scheduler runs;
``derive`` composes the same steps as one lazy plan for read-only queries;
``runs`` runs the jobs against a fresh warehouse for the write-path queries;
the other modules (intake, marts, serving, catalog, history, upkeep) hold one
function per published query, each taking a Spark session and the folder of
input tables.  ``sql`` holds DuckDB statements that state what the queries
return, used as oracles in the tests.
"""
