"""Literal value lists of the vehicle registry and the daily grid.

These lists define the generated data; they are kept exactly as the registry
declares them, in declaration order (order matters: the rounded draw gives the
first and last entries half the weight of the others).
"""

from datetime import date

# First names given to generated people (13 entries).
FIRST_NAMES = ("Romulo", "Ricardo", "Romina", "Fabricio", "Francisca", "Noa", "Silvia",
               "Priscila", "Tiziana", "Ana", "Horacio", "Nayara", "Mario")

# Surnames given to generated people (16 entries).
SURNAMES = ("Perez", "Ortigoza", "Tucci", "Smith", "Fernandez", "Samuel", "Veloso", "Guevara",
            "Calvo", "Cantina", "Casas", "Quesada", "Rodriguez", "Ike", "Baldo", "Vespi")

# Car makers: (id_emp, nombre_emp, pais).
MAKERS = (("OPEL", "Wi leben motors", "Germany"),
          ("FORD", "Ford Industries", "Germany"),
          ("FIAT", "Fab Ita AT", "Italy"),
          ("SEAT", "S Española AuTo", "Spain"))

# Labels of the daily grid (13 entries).
GRID_LABELS = ("Gandalf", "Dumbledore", "Theodore", "Clarkson", "Crawley", "Fernandez", "Aquamenti",
               "Cicerus", "Tiffany", "Polka", "Beer", "Glasses", "Cigar")

# Offence severity enum, in declared order (GRAVE < MEDIO < LEVE).
SEVERITIES = ("GRAVE", "MEDIO", "LEVE")

# Identity-document type enum, in declared order.
DOCUMENT_TYPES = ("DNI", "Pasaporte", "LC", "LE", "Cedula")

# Allowed plate origins and sex codes.
REGIONS = ("EXT", "NAC")
SEX_CODES = ("F", "M", "I")

# Declared fixed widths (CHAR(n)) of registry text columns.
MAKER_CODE_WIDTH = 4
PLATE_WIDTH = 6
REGION_WIDTH = 3
SEX_WIDTH = 1

# National-ID range of the generated people, and the bucket width of the people folder.
PEOPLE_LO = 20_000_000
PEOPLE_HI = 22_000_000
BUCKET_WIDTH = 100_000

# Day the stored registry tables are anchored to.
TABLES_AS_OF = date(2026, 6, 30)
DEFAULT_SEED = 42
