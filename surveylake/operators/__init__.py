"""DataFrame -> DataFrame building blocks.

* ``headers``   -- header cleaning (plain and tuple styles, unique names)
* ``schema``    -- lineage stamps, conformance to the unified schema, unions,
                   numeric-coercion reports
* ``aggregate`` -- counts, conditional counts, rates, dense shares, crosstabs
* ``rank``      -- top-k reports and ranks within groups
* ``choices``   -- multi-select answers: pieces, distinct sets, pairs
* ``join``      -- broadcast of lookups after a measured size check
"""
