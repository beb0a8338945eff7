"""Read image files into DataFrames.

Both decoders produce an ``image`` struct with ``width``, ``height``, ``channels``, ``row_bytes`` (including padding),
``bottom_up`` and ``data``, which holds the pixel rows in BGR channel order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.file_trees import folder_uri, list_files, read_files
from tallyframe.sources.folders import resolve_path

_BMP_SIGNATURE = b"BM"

# Little-endian BMP header fields, as (offset, size in bytes).
_PIXEL_OFFSET, _HEADER_SIZE = (10, 4), (14, 4)
_WIDTH = (18, 4)
_HEIGHT = (22, 4)
_BITS = (28, 2)
_COMPRESSION = (30, 4)
_CORE_WIDTH = (18, 2)
_CORE_HEIGHT = (20, 2)
_CORE_BITS = (24, 2)

# Sizes of the file header, the legacy BITMAPCOREHEADER, and BITMAPINFOHEADER (the smallest modern DIB header).
_FILE_HEADER_BYTES = 14
_CORE_HEADER_BYTES = 12
_INFO_HEADER_BYTES = 40

# Spark estimates a 4 MB open cost per file, so an input split holds at most 32 images. That is too little work
# for a task that may first have to load a neural network.
_SPLITS_PER_TASK = 32

_SCHEME_AND_HOST_PATTERN = "^[^/]*(//[^/]*)?"


def read_images(spark: SparkSession, root: str, any_format: bool = False) -> DataFrame:
    """Return the relative ``path`` and ``image`` of every file under ``root``; the image is null if decoding fails.

    Supports 24-bit BMP, or with ``any_format`` anything Spark's image source can decode, such as JPEG. Spark
    treats files and directories whose names start with a dot or an underscore as hidden, so they are skipped.

    Files are listed on the executors. With ``any_format``, or on a file system that Arrow cannot open, this falls
    back to Spark's file sources, whose listing must fit in the driver's heap.
    """
    if not any_format and (uri := folder_uri(spark, root)):
        return _read_bitmaps(spark, uri)
    # Scans skip zero-byte files, so recover them from the file listing that Spark has already built.
    files = _load_files(spark, root, "binaryFile")
    input_files = spark._jvm.scala.Predef.genericWrapArray(
        files._jdf.inputFiles()
    ).toSeq()
    listing_jdf = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    all_paths = DataFrame(listing_jdf, spark).select(
        _relative_path(spark, root, "value")
    )
    empty_files = all_paths.join(
        files.select(_relative_path(spark, root, "_metadata.file_path")),
        "path",
        "left_anti",
    )
    return _read_decoded_files(spark, root, any_format).unionByName(
        empty_files, allowMissingColumns=True
    )


def read_class_folders(
    spark: SparkSession, root: str, any_format: bool = False
) -> DataFrame:
    """Return the ``folder``, ``file_name`` and ``image`` of every decodable image that ``read_images`` finds.

    ``folder`` is the top-level directory under ``root``, or null for a file directly in ``root``. ``file_name`` is the
    rest of the path, so ``cat/2019/a.bmp`` has folder ``cat`` and file name ``2019/a.bmp``.
    """
    parts = F.split("path", "/", 2)
    folder = F.when(F.size(parts) > 1, parts[0])
    file_name = F.element_at(parts, -1)
    uri = None if any_format else folder_uri(spark, root)
    images = (
        _read_bitmaps(spark, uri)
        if uri
        else _read_decoded_files(spark, root, any_format)
    )
    valid_images = images.filter(F.col("image").isNotNull())
    return valid_images.select(
        folder.alias("folder"), file_name.alias("file_name"), "image"
    )


def decode_bitmaps(files: DataFrame) -> DataFrame:
    """Add an ``image`` column, which is null unless ``content`` is a complete uncompressed 24-bit BMP.

    Only the header is parsed, using native column expressions, so no Python workers are needed.
    """
    is_core_header = _decode_uint_le(_HEADER_SIZE) == _CORE_HEADER_BYTES
    is_uncompressed = (_decode_uint_le(_HEADER_SIZE) >= _INFO_HEADER_BYTES) & (
        _decode_uint_le(_COMPRESSION) == 0
    )
    header_columns = {
        "_start": _decode_uint_le(_PIXEL_OFFSET),
        "_bits": F.when(is_core_header, _decode_uint_le(_CORE_BITS)).when(
            is_uncompressed, _decode_uint_le(_BITS)
        ),
        "_width": F.when(is_core_header, _decode_uint_le(_CORE_WIDTH)).otherwise(
            _to_signed_int32(_decode_uint_le(_WIDTH))
        ),
        "_height": F.when(is_core_header, _decode_uint_le(_CORE_HEIGHT)).otherwise(
            _to_signed_int32(_decode_uint_le(_HEIGHT))
        ),
    }
    pixel_offset = F.col("_start")
    width = F.col("_width")
    height = F.abs("_height")
    row_bytes = F.ceil(width * 3 / 4) * 4
    pixel_bytes = F.try_multiply(row_bytes, height)
    is_valid = (
        (F.substring("content", 1, 2) == F.lit(_BMP_SIGNATURE))
        & (F.col("_bits") == 24)
        & (F.least(width, height) > 0)
        & (pixel_offset >= _FILE_HEADER_BYTES + _decode_uint_le(_HEADER_SIZE))
        & (pixel_bytes <= F.length("content") - pixel_offset)
    )
    data = F.substring(
        "content", (pixel_offset + 1).try_cast("int"), pixel_bytes.try_cast("int")
    )
    image = _build_image_struct(
        width, height, F.lit(3), row_bytes, F.col("_height") > 0, data
    )
    return (
        files.withColumns(header_columns)
        .withColumn("image", F.when(is_valid, image))
        .drop(*header_columns)
    )


def _read_bitmaps(spark: SparkSession, uri: str) -> DataFrame:
    return decode_bitmaps(read_files(list_files(spark, uri), uri, _BMP_SIGNATURE)).drop(
        "content"
    )


def _load_files(spark: SparkSession, root: str, file_format: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", True).format(file_format).load(root)


def _read_decoded_files(spark: SparkSession, root: str, any_format: bool) -> DataFrame:
    files = _load_files(spark, root, "image" if any_format else "binaryFile")
    path = _relative_path(spark, root, "_metadata.file_path")
    if any_format:
        width = F.col("image.width")
        channels = F.col("image.nChannels")
        image = _build_image_struct(
            width,
            F.col("image.height"),
            channels,
            width * channels,
            F.lit(False),
            F.col("image.data"),
        )
        images = files.select(path, F.when(width > 0, image).alias("image"))
    else:
        images = decode_bitmaps(files.select(path, "content")).drop("content")
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        files.rdd.getNumPartitions() // _SPLITS_PER_TASK,
    )
    return images.coalesce(num_partitions)


def _relative_path(spark: SparkSession, root: str, uri_column: str) -> Column:
    # The URI is percent-encoded, but "+" is literal, so escape it to keep url_decode from turning it into a space.
    absolute_path = F.url_decode(
        F.replace(
            F.regexp_replace(uri_column, _SCHEME_AND_HOST_PATTERN, ""),
            F.lit("+"),
            F.lit("%2B"),
        )
    )
    fs, hadoop_path = resolve_path(spark, root)
    return F.element_at(
        F.split(absolute_path, "/", fs.makeQualified(hadoop_path).depth() + 2), -1
    ).alias("path")


def _build_image_struct(
    width: Column,
    height: Column,
    channels: Column,
    row_bytes: Column,
    bottom_up: Column,
    data: Column,
) -> Column:
    sizes = {
        "width": width,
        "height": height,
        "channels": channels,
        "row_bytes": row_bytes,
    }
    fields = (size.try_cast("int").alias(name) for name, size in sizes.items())
    return F.struct(*fields, bottom_up.alias("bottom_up"), data.alias("data"))


def _decode_uint_le(field: tuple[int, int]) -> Column:
    offset, size = field
    big_endian_bytes = (
        F.substring("content", offset + position, 1) for position in range(size, 0, -1)
    )
    return F.conv(F.hex(F.concat(*big_endian_bytes)), 16, 10).try_cast("bigint")


def _to_signed_int32(value: Column) -> Column:
    return (value + 2**31) % 2**32 - 2**31
