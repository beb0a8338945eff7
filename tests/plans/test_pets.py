import struct
from collections import defaultdict

import numpy as np
import pytest

from tallyframe.jobs import image_embeddings
from tallyframe.ml import networks
from tallyframe.ml.image_features import extract_features, resize
from tallyframe.plans.pets import pictures, queries
from tallyframe.sources.images import decode_bitmaps, read_class_folders, read_images
from tallyframe.sources.inline import create_inline_df
from tallyframe.sources.tables import SCHEMAS, read_table
from tests.pictures import bmp, make_identity_onnx_model, png, make_random_image
from tests.support import assert_rows, get_executed_plan

SAMPLE_IMAGE = make_random_image(5, 7)
VALID_BMPS = [
    bmp(SAMPLE_IMAGE),
    bmp(SAMPLE_IMAGE, top_down=True),
    bmp(SAMPLE_IMAGE, header_bytes=124),
    bmp(SAMPLE_IMAGE, header_bytes=12),
]
VALID_BMPS.append(VALID_BMPS[0] + b"trailer")

# Deliberately corrupt or unsupported BMP files.
INVALID_BMPS = [
    b"",
    b"BM",
    b"no picture at all, but long enough to hold the header of one" * 3,
    VALID_BMPS[0][:30],
    VALID_BMPS[0][:-5],
    b"XX" + VALID_BMPS[0][2:],
    bmp(SAMPLE_IMAGE, bits=8),
    bmp(SAMPLE_IMAGE, compression=1),
    bmp(SAMPLE_IMAGE[:0]),
    *(
        VALID_BMPS[0][:18] + struct.pack("<ii", width, -(2**31)) + VALID_BMPS[0][26:]
        for width in (2**31 - 1, -7)
    ),
]


def make_pet_images(spark, contents, folder="cat"):
    return create_inline_df(
        spark,
        [(image_id, folder, content) for image_id, content in enumerate(contents)],
        SCHEMAS["pet_images"],
    )


def write_files(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def compute_cell_means(image_id, pixels):
    pixels_by_cell = defaultdict(list)
    for y, x in np.ndindex(pixels.shape[:2]):
        pixels_by_cell[
            4 * (4 * y // pixels.shape[0]) + 4 * x // pixels.shape[1]
        ].append(pixels[y, x])
    return [
        (image_id, cell, *np.mean(colours, axis=0).tolist())
        for cell, colours in pixels_by_cell.items()
    ]


def test_catalog_flags_readable_files_without_python_udfs(spark):
    contents = VALID_BMPS + INVALID_BMPS
    catalog_df = pictures.build_catalog(
        make_pet_images(spark, contents, "dog").repartition(2)
    )
    expected = [
        (
            image_id,
            1,
            len(content),
            *((True, 7, 5, 3) if content in VALID_BMPS else (False, None, None, None)),
        )
        for image_id, content in enumerate(contents)
    ]
    assert_rows(catalog_df, expected)
    assert "Arrow" not in get_executed_plan(
        catalog_df
    ) and "Python" not in get_executed_plan(catalog_df)


def test_label_is_null_for_unknown_class_folder(spark):
    assert (
        pictures.build_catalog(make_pet_images(spark, [b""], "Cat")).first().label
        is None
    )


def test_cell_colours_match_reference_implementation(spark):
    extra_images = [
        make_random_image(*shape, seed=1) for shape in [(1, 1), (2, 9), (4, 4), (17, 3)]
    ]
    images_df = make_pet_images(
        spark, VALID_BMPS + [bmp(pixels) for pixels in extra_images] + INVALID_BMPS
    )
    valid_images = [SAMPLE_IMAGE] * len(VALID_BMPS) + extra_images
    assert_rows(
        pictures.compute_cell_colours(images_df),
        [row for pair in enumerate(valid_images) for row in compute_cell_means(*pair)],
    )


def test_catalog_and_feature_queries_match_reference_decoder(spark, any_data_dir):
    expected_catalog, expected_colours = [], []
    for image_id, folder, content in read_table(
        spark, any_data_dir, "pet_images"
    ).collect():
        width, height = (
            struct.unpack_from("<ii", content, 18) if content[:2] == b"BM" else (0, 0)
        )
        stride = (3 * width + 3) // 4 * 4
        is_readable = width > 0 and len(content) >= 54 + stride * height
        dimensions = (width, height, 3) if is_readable else (None, None, None)
        expected_catalog.append(
            (
                image_id,
                {"cat": 0, "dog": 1}.get(folder),
                len(content),
                is_readable,
                *dimensions,
            )
        )
        if is_readable:
            scanlines = [
                list(content[54 + stride * y :][: 3 * width])
                for y in reversed(range(height))
            ]
            expected_colours += compute_cell_means(
                image_id, np.reshape(scanlines, (height, width, 3))[..., ::-1]
            )
    assert_rows(queries.image_catalog(spark, any_data_dir), expected_catalog)
    assert_rows(queries.image_batch_features(spark, any_data_dir), expected_colours)


def test_resize_preserves_same_size_and_uniform_images_and_interpolates_linearly():
    assert resize(SAMPLE_IMAGE, 5, 7) == pytest.approx(SAMPLE_IMAGE)
    assert resize(np.full((9, 2, 3), 7), 3, 5) == pytest.approx(np.full((3, 5, 3), 7))
    assert resize(np.array([[[0] * 3, [4] * 3]]), 1, 4)[0, :, 0] == pytest.approx(
        [0, 1, 3, 4]
    )


@pytest.mark.parametrize("any_format", [False, True])
def test_read_class_folders_decodes_same_pixels_across_formats(
    spark, tmp_path, any_format
):
    opaque_rgba = np.dstack([SAMPLE_IMAGE, np.full((5, 7), 255, np.uint8)])
    files = {
        "big cat+/a 1%.bmp": bmp(SAMPLE_IMAGE),
        "dog/b.png": png(SAMPLE_IMAGE),
        "dog/c.png": png(opaque_rgba),
        "dog/d.txt": b"x",
    }
    images_df = read_class_folders(spark, write_files(tmp_path, files), any_format)
    expected_keys = [("big cat+", "a 1%.bmp")] + [
        ("dog", "b.png"),
        ("dog", "c.png"),
    ] * any_format
    features_df = extract_features(
        images_df, lambda batch: [pixels.ravel() for pixels in batch]
    )
    assert_rows(
        features_df,
        [(*key, SAMPLE_IMAGE.ravel().astype(float).tolist()) for key in expected_keys],
    )


def test_executor_file_listing_matches_spark_and_avoids_driver_listing(
    spark, tmp_path, monkeypatch
):
    visible_paths = ["top.bmp", "cat/2019/é 1%+.bmp", "cat/a.bmp.gz", "_year=1/a.bmp"]
    hidden_paths = ["cat/.a.bmp", "_drafts/a.bmp", "dog/a.bmp._COPYING_"]
    invalid_files = {
        f"dog/{index}.bmp": content for index, content in enumerate(INVALID_BMPS)
    }
    root = write_files(
        tmp_path / "mes vidéos+ 1%",
        dict.fromkeys(visible_paths + hidden_paths, bmp(SAMPLE_IMAGE)) | invalid_files,
    )
    all_images_df = read_images(spark, root)
    readable_df = read_class_folders(spark, root)
    assert_rows(
        all_images_df.select("path"),
        [(path,) for path in (*visible_paths, *invalid_files)],
    )
    assert not [
        file
        for df in (all_images_df, readable_df)
        for file in df.inputFiles()
        if file.endswith(".bmp")
    ]

    monkeypatch.setattr(
        "tallyframe.sources.images.folder_uri", lambda spark, root: None
    )
    assert sorted(all_images_df.collect()) == sorted(read_images(spark, root).collect())
    assert sorted(readable_df.collect(), key=str) == sorted(
        read_class_folders(spark, root).collect(), key=str
    )


@pytest.mark.parametrize("shape", [("n", 5, 7, 3), ("n", 3, 5, 7), (1, 3, 5, 7)])
def test_model_receives_normalised_images_in_its_input_layout(spark, tmp_path, shape):
    (tmp_path / "net.onnx").write_bytes(make_identity_onnx_model(*shape))
    images_df = (
        decode_bitmaps(make_pet_images(spark, VALID_BMPS + INVALID_BMPS))
        .select("image")
        .coalesce(1)
    )
    feature_rows = image_embeddings.extract_image_features(
        images_df, f"{tmp_path}/net.onnx"
    ).collect()
    normalised_image = SAMPLE_IMAGE / 127.5 - 1
    expected = (
        normalised_image.transpose(2, 0, 1) if shape[1] == 3 else normalised_image
    ).ravel()
    assert np.array([row.features for row in feature_rows]) == pytest.approx(
        np.tile(expected, (5, 1)), abs=1e-6
    )


def test_embedding_job_writes_selected_layer_at_default_input_size(spark, tmp_path):
    model_files = {"net.onnx": make_identity_onnx_model("n", "height", "width", 3)}
    write_files(
        tmp_path,
        model_files | {"images/cat/white.bmp": bmp(np.full((2, 2, 3), 255, np.uint8))},
    )
    image_embeddings.main(
        [
            f"{tmp_path}/images",
            f"{tmp_path}/net.onnx",
            f"{tmp_path}/out",
            "--layer",
            "negated",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        [("cat", "white.bmp", [-1.0] * (299 * 299 * 3))],
    )


def test_extractor_rejects_model_too_large_to_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(networks, "MAX_NETWORK_BYTES", 10)
    (tmp_path / "net.onnx").write_bytes(make_identity_onnx_model(1, 3, 2, 2))
    with pytest.raises(ValueError, match="at most"):
        networks.NetworkExtractor(spark, f"{tmp_path}/net.onnx")
