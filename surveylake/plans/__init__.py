"""The jobs, built from the operators.

* ``editions``        -- landing and harmonising editions, refreshing one edition
* ``analyses``        -- chart analyses and further cuts of the unified table
* ``report``          -- the labelled chart report, published from one shared scan
* ``quality``         -- validation of exports and of the unified rows
* ``extended``        -- answers the unified schema does not carry
* ``comments``        -- redaction and word frequencies of free-text comments
* ``estimates``       -- sketches, stratified samples and raking weights
* ``models``          -- Spark ML classifiers and segments
* ``pulse``           -- analyses of the pulse answer log
* ``jobs``            -- every job as a function of (spark, source folder)
* ``building_blocks`` -- single operators run over a source folder
* ``reference_sql``   -- DuckDB SQL stating the results, used by the tests
"""
