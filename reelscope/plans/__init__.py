"""Jobs that compose the operators: the study, reports and named queries."""
