"""Table builders and questions: the relational layer, the warehouse, the answers."""
