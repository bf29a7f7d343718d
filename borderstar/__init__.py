"""Spark jobs for traveller arrival records.

The package turns monthly arrival exports and their code lists into a typed star schema, checks it, and
answers questions about ports of entry, airlines, seasons and destination states. Everything is written
as DataFrame transformations so that Catalyst plans the whole job and the work scales with the cluster.

Layout:

* ``functions`` -- column expressions: integer and date decoding, text cleaning.
* ``sources`` -- readers and writers for the input tables and file formats.
* ``operators`` -- generic DataFrame operators (dense ids, latest versions, profiles, checks, top-k).
* ``plans`` -- the jobs' logic, one function per report or load step, with reference SQL for checking them.
* ``streaming`` -- incremental loads with Structured Streaming.
* ``jobs`` -- every job ready to run over a folder of input tables; ``python -m borderstar JOB DIR`` runs one.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
