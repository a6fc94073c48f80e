"""Jobs of the library, from staging to published datasets, composed in
:mod:`cairn.plans.warehouse`."""
