"""Jobs built from the operators: bronze tables, reports, gold staging, full refresh."""
