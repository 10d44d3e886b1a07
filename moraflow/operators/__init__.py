"""DataFrame -> DataFrame operators of the warehouse.  None of them does I/O."""
