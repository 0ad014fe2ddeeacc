"""Table transfers between file formats and storage backends."""
