-- Fields of the composite identity-document key, with owner and issue date.
SELECT documento.tipo AS tipo, documento.num AS num, dni, emitido FROM documento
