"""Jobs: the operators wired over the stored tables, one function per report or job."""
