"""Report and planning jobs built on the generic operators: fiscal calendar, finished-goods and yarn
planning, stock reports, payroll, sales, waste and cutting-table productivity."""
