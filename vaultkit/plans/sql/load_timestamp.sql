SELECT *, TIMESTAMP '2025-02-01 00:00:00' AS LoadDateTime FROM airport
