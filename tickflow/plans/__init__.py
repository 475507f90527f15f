"""Named jobs: batch jobs in :mod:`tickflow.plans.batch`, streaming runs in
:mod:`tickflow.plans.streams`."""
