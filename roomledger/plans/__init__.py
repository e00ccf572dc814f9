"""Jobs: each reads the tables of a folder and runs one operator with its
standard parameters.  ``roomledger.plans.jobs`` lists them all."""
