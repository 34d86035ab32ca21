"""Jobs: each reads landed data or a lake layer, runs DataFrame operators, and
returns (or writes) the result. Functions named ``*_job`` take a session and the
folder holding the landed tables, so they can be scheduled as they are."""
